"""Alignment of two tokenizers and its perfect hash against brute-force versions."""

from __future__ import annotations

import hashlib
import os
import pickle
from collections import Counter

import numpy as np
import pytest

from topicflow.llm.perfect_hash import PerfectHash
from topicflow.llm.tokenizer_alignment import align

FIELDS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


@pytest.fixture(scope="module")
def vocabularies() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _texts() -> list[str | None]:
    """Made-up texts with odd characters, copies, and one longer than most."""
    return [
        None,
        "",
        " ",
        "  two  spaces  ",
        "The well-known “quote” ended.\n\nNext\tparagraph, 12,345.67 km!",
        "The well-known “quote” ended.\n\nNext\tparagraph, 12,345.67 km!",
        "<|endoftext|> and <s> are plain text </s>",
        "a ▁ mark that one vocabulary reads as a space",
        "naïve café – 東京 は 大きい　です \U0001f600 ok   end\x00",
        "x" * 5_000 + " " + "word " * 20_000,
    ]


def _plainly(texts: list[str | None], byte_level: str, pieces: str) -> list[tuple]:
    """Every text encoded whole and every token compared with all others of its text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
    first.encode_special_tokens = True
    spans, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        whole = a is not None and "▁" not in text
        b = second.encode(text) if whole else []
        found = []
        if whole:
            at, a_ends = 0, []
            places = np.cumsum([0] + [len(c.encode()) for c in " " + text])
            # Characters split over several tokens have no end of their own: count bytes in the entry instead.
            for token in a.tokens:
                at += len(token)
                a_ends.append(at)
            assert at == places[-1]
            b_ends = np.cumsum([1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode()) for i in b]).tolist()
            i = j = 0
            groups, from_a, from_b = [], 0, 0
            for end in sorted({*a_ends, *b_ends}):
                found.append((a.ids[i], b[j]))
                ends_a, ends_b = a_ends[i] == end, b_ends[j] == end
                i, j = i + ends_a, j + ends_b
                if ends_a and ends_b:
                    groups.append(",".join(map(str, a.ids[from_a:i])) + "|" + ",".join(map(str, b[from_b:j])))
                    from_a, from_b = i, j
            spans.append((len(a.ids), len(b), len(groups), found, hashlib.sha256(";".join(groups).encode()).hexdigest()))
        else:
            spans.append((0, 0, 0, [], ""))
        counts.update(found)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [
        (n_a, n_b, n_groups, len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links), digest)
        for n_a, n_b, n_groups, links, digest in spans
    ]


@pytest.mark.parametrize("most_pairs", [1_000_000, 40])
def test_alignment_equals_whole_texts_compared_token_by_token(spark, vocabularies, most_pairs):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(_texts())], "doc_id BIGINT, text STRING, n_best STRING")
    found = align(docs.repartition(3), *vocabularies, most_pairs=most_pairs).orderBy("doc_id").collect()
    assert [tuple(row[f] for f in FIELDS) for row in found] == _plainly(_texts(), *vocabularies)


def test_alignment_of_an_empty_table(spark, vocabularies):
    assert align(spark.createDataFrame([], "doc_id BIGINT, text STRING"), *vocabularies).count() == 0


def test_perfect_hash_numbers_keys_without_gaps_and_knows_strangers():
    keys = np.unique(np.random.default_rng(5).integers(0, 2**63, 50_000).astype(np.uint64))
    numbers = pickle.loads(pickle.dumps(PerfectHash(keys)))
    found = numbers.look_up(keys)
    assert sorted(found) == list(range(len(keys))) and (numbers.keys[found] == keys).all()
    assert (numbers.look_up(keys + np.uint64(1))[~np.isin(keys + np.uint64(1), keys)] == -1).all()
    assert len(PerfectHash(keys[:0])) == 0 and PerfectHash(keys[:0]).look_up(keys[:2]).tolist() == [-1, -1]
