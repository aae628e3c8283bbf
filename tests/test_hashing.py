"""Hashed term counts agree with a plain MurmurHash3 x86_32 (seed 42)."""

from collections import Counter

from topicflow.operators.features import hashed_counts


def murmur3_x86_32(data: bytes, seed: int = 42) -> int:
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & mask

    h = seed
    blocks = len(data) // 4
    for i in range(blocks):
        k = int.from_bytes(data[4 * i : 4 * i + 4], "little")
        k = rotl((k * c1) & mask, 15) * c2 & mask
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & mask
    tail = data[4 * blocks :]
    k = 0
    for i, b in enumerate(tail):
        k ^= b << (8 * i)
    if tail:
        h ^= rotl((k * c1) & mask, 15) * c2 & mask
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def test_buckets_match_murmur3(spark):
    tokens = ["a", "ab", "abc", "abcd", "abcde", "café", "naïve", "", "zürich", "日本語", "a_b", "3"]
    df = spark.createDataFrame([(1, tokens), (2, ["a", "a", "a"])], "line_id INT, tokens ARRAY<STRING>")
    got = {(r["line_id"], r["bucket"]): r["count"] for r in hashed_counts(df, 1000, "line_id").collect()}
    expected = {}
    for line_id, toks in [(1, tokens), (2, ["a", "a", "a"])]:
        for bucket, n in Counter(murmur3_x86_32(t.encode("utf-8")) % 1000 for t in toks).items():
            expected[(line_id, bucket)] = n
    assert got == expected


def test_counts_sum_to_token_count(spark, tables):
    from pyspark.sql import functions as F

    from topicflow.functions.text import tokenize_words
    from topicflow.plans import inputs

    tokens = tokenize_words(inputs.labelled_corpus(spark, tables))
    sizes = {r["line_id"]: r["n"] for r in tokens.select("line_id", F.size("tokens").alias("n")).collect()}
    sums = {
        r["line_id"]: r["n"]
        for r in hashed_counts(tokens, 10_000, "line_id").groupBy("line_id").agg(F.sum("count").alias("n")).collect()
    }
    assert sums == {k: v for k, v in sizes.items() if v > 0}
