"""Fingerprints of documents against the same sketch made with plain Python."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from topicflow.llm.document_fingerprints import THRESHOLD, as_text, containment, fingerprint, merged, resemblance


def _prose(seed: int, n: int) -> str:
    """Made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def _plainly(text: str | None) -> list[int]:
    words, hashes = (text or "").lower().split(), set()
    for start in range(max(1, len(words) - 4) if words else 0):
        value = 42
        for word in words[start : start + 5]:
            value = xxhash.xxh64_intdigest(word.encode(), value)
        hashes.add(value >> 32)
    return sorted(h for h in hashes if h < THRESHOLD) or sorted(hashes)[:1]


def test_fingerprints_equal_a_plain_sketch(spark):
    texts = [None, "", " \n", "one", "One  two", _prose(1, 5), _prose(2, 6), _prose(3, 30_000), "same words " * 50]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, text STRING")
    found = {r["i"]: r["f"] for r in rows.select("i", fingerprint(F.col("text")).alias("f")).collect()}
    assert found == {i: _plainly(text) for i, text in enumerate(texts)}


@pytest.fixture(scope="module")
def quoted(spark):
    """A short text, a long one that quotes it, and one that has nothing to do with them."""
    short, other = _prose(4, 2_000), _prose(5, 2_000)
    whole = f"{_prose(6, 30_000)} {short} {_prose(7, 30_000)}"
    row = spark.createDataFrame([(short, whole, other)], "short STRING, whole STRING, other STRING")
    return row.select(*(fingerprint(F.col(c)).alias(c) for c in row.columns))


def test_a_quoted_text_is_contained_however_long_the_other_is(quoted):
    short, whole, other = (F.col(c) for c in quoted.columns)
    found = quoted.select(containment(short, whole), containment(whole, short), resemblance(short, whole), containment(short, other)).first()
    assert found[0] == 1 and found[3] == 0
    assert found[1] == pytest.approx(2 / 62, abs=0.01) and found[2] == pytest.approx(2 / 62, abs=0.01)


def test_merged_fingerprints_stand_for_both_texts(quoted):
    both = merged(F.col("short"), F.col("other"))
    assert quoted.select(containment(F.col("short"), both), containment(F.col("other"), both)).first() == (1, 1)


def test_texts_without_words(spark):
    empty, word = fingerprint(F.lit(" ")), fingerprint(F.lit("word"))
    row = spark.range(1).select(resemblance(empty, empty), resemblance(empty, word), containment(empty, word), as_text(empty)).first()
    assert tuple(row) == (1, 0, 0, "")
