"""Operators on texts against brute-force versions, on small made-up rows."""

from __future__ import annotations

import glob
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from topicflow.llm import huffman
from topicflow.llm.benchmark_leaks import benchmark_leaks
from topicflow.llm.mixture_packing import ROUND, MixtureSchedule, NestedSchedule, pack, sequences
from topicflow.llm.near_duplicates import near_duplicate_groups, pairs_of_groups, with_smallest_other
from topicflow.llm.repeated_lines import remove_repeated_lines
from topicflow.llm.token_files import read_token_files, write_token_files
from topicflow.workspace import work_root

SCHEMA = "doc_id BIGINT, text STRING, source STRING, lines STRING, words STRING, `group` STRING"


def _prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(words)).capitalize()


def _rows() -> list[tuple]:
    """Made-up texts: copies, near copies, null, empty, very long, odd characters."""
    base = _prose(1, 120)
    texts = [base, base, base.upper(), base.replace("a", "A", 1) + " end", None, "", " \n\t ", "one", "one two", "ONE two"]
    texts += [" ".join(w if i != k else "changed" for i, w in enumerate(base.split())) for k in range(0, 110, 10)]
    texts += [_prose(2, 30_000), "é  “x”  <|endoftext|> \x01", _prose(3, 60) + "\n" + base, _prose(4, 80)]
    return [(i, t, f"s{i % 3}" if i % 7 else None, "x", "y", "z") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _ids(vocabulary: str, text: str | None, end: int) -> bytes:
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4").tobytes()


def test_token_files_give_back_the_tokenizers_ids(spark, docs, vocabulary, scratch):
    write_token_files(docs, f"{scratch}/tokens", vocabulary, end_id=2)
    found = sorted(map(tuple, read_token_files(spark, f"{scratch}/tokens").collect()))
    start = 0
    for (doc_id, text, *_), row in zip(_rows(), found, strict=True):
        ids = _ids(vocabulary, text, 2)
        assert row == (doc_id, start, len(ids) // 4, ids)
        start += len(ids) // 4


def test_huffman_codes_are_optimal_under_the_limit():
    assert sorted(huffman.code_lengths(np.array([1, 1, 2, 4, 0, 8]))) == [0, 1, 2, 3, 4, 4]
    counts = np.array([2**i for i in range(40)])
    lengths = huffman.code_lengths(counts)
    assert lengths.max() == huffman.MAX_BITS and sum(2.0 ** -lengths.astype(float)) == 1
    ids = np.random.default_rng(1).integers(0, 40, 10_001)
    payload, offsets = huffman.encode(ids, lengths, huffman.canonical_codes(lengths))
    assert (huffman.decode(payload, offsets, len(ids), huffman.decoding_table(lengths)) == ids).all()


def test_packing_places_every_token_once(docs, vocabulary):
    pieces = [r.asDict() for r in pack(docs, vocabulary, end_id=1, capacity=64).collect()]
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_doc[piece["doc_id"]].append((piece["start"], bytes(piece["ids"])))
        by_sequence[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for doc_id, text, *_ in _rows():
        assert b"".join(ids for _, ids in sorted(by_doc[doc_id])) == _ids(vocabulary, text, 1)
    for number, parts in by_sequence.items():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 64 or number == max(by_sequence)


def test_joined_sequences_are_full(docs, vocabulary):
    sizes = [(r["sequence_id"], r["n_tokens"], len(r["ids"])) for r in sequences(pack(docs, vocabulary, capacity=64)).collect()]
    assert all(n == 64 and size == 256 for number, n, size in sizes if number < len(sizes) - 1)


def _taken(schedule: NestedSchedule, totals: dict, capacity: int) -> dict:
    """Tokens of each queue by sequence, after checking that pieces fill the sequences without gaps."""
    taken, filled = {q: Counter() for q in totals}, defaultdict(list)
    for queue, n in totals.items():
        done = 0
        for at in range(0, n, 700):  # documents of 700 tokens
            for start, length, sequence, offset in schedule.cut(queue, at, min(700, n - at)):
                assert at + start == done
                done += length
                taken[queue][sequence] += length
                filled[sequence].append((offset, length))
        assert done == n
    for sequence, parts in filled.items():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == min(capacity, sum(totals.values()) - sequence * capacity)
    return taken


@pytest.mark.parametrize("totals", [{f"s{i}": 1_000 for i in range(1_000)}, {"a": 999_500, "b": 600_000, "rare": 800, "once": 1}])
def test_small_sources_keep_within_a_round_of_a_plain_deficit_loop(totals):
    capacity, whole = 256, sum(totals.values())
    taken = _taken(NestedSchedule(totals, None, capacity), totals, capacity)
    small = [q for q, n in totals.items() if n * capacity < 2 * whole]
    large = sorted(set(totals) - set(small), key=totals.get)
    turns = small + large[:1]  # what takes turns in one place
    place = sum(totals[q] for q in turns)
    # How many tokens others may be ahead of a queue within a round of turns.
    most_apart = dict.fromkeys(totals, 2) | {q: 2 + capacity * ROUND * min(totals[q], place - totals[q]) / place for q in turns}

    credit, served = dict.fromkeys(totals, 0.0), dict.fromkeys(totals, 0)
    sums = dict.fromkeys(totals, 0)
    for sequence in range(whole // capacity):
        for queue, n in totals.items():
            credit[queue] += capacity * n / whole
            due = int(credit[queue])  # what a plain loop serves now; the rest is its deficit
            credit[queue] -= due
            served[queue] += due
            sums[queue] += taken[queue][sequence]
            assert abs(sums[queue] - served[queue]) <= most_apart[queue]


def test_small_explicit_targets_are_kept():
    totals, shares = {"a": 200_000, "b": 200_000, "c": 50_000}, {"a": 0.6, "b": 0.399, "c": 0.001}
    taken = _taken(NestedSchedule(totals, shares, 256), totals, 256)
    first = {q: sum(n for sequence, n in of.items() if sequence < 1_000) for q, of in taken.items()}
    assert first["c"] == pytest.approx(256, abs=256 * ROUND * 0.001 * 2) and first["a"] == pytest.approx(153_600, rel=0.01)


def test_schedule_keeps_to_target_proportions_until_a_queue_runs_dry():
    schedule = MixtureSchedule([1000, 1000, 1000], [2, 1, 1], 100)
    for sequence in range(20):
        taken = [schedule.taken(queue, sequence + 1) - schedule.taken(queue, sequence) for queue in range(3)]
        assert sum(taken) == 100 and taken[0] == 50
    assert schedule.taken(0, 25) == 1000


def _component(sets: dict[int, frozenset], percent: int) -> dict[int, int]:
    top = {d: d for d in sets}
    alike = [(a, b) for a, x in sets.items() for b, y in sets.items() if x and y and 100 * len(x & y) >= percent * len(x | y)]
    for _ in sets:
        for a, b in alike:
            top[a] = top[b] = min(top[a], top[b])
    return top


def _shingle_sets(rows: list[tuple]) -> dict[int, frozenset]:
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = frozenset(tuple(words[i : i + 4]) for i in range(max(len(words) - 3, min(len(words), 1))))
    return sets


def test_near_duplicate_groups_match_all_pairs(docs):
    sets = _shingle_sets(_rows())
    expected = _component(sets, 80)
    for row in near_duplicate_groups(docs, shingle_words=4).collect():
        assert row["n_shingles"] == len(sets[row["doc_id"]])
        assert row["component_id"] == expected[row["doc_id"]]
        assert row["kept"] == (row["doc_id"] == row["component_id"])


def test_texts_around_one_passage_are_linked_as_all_pairs_say(spark):
    passage, rng = _prose(11, 50), random.Random(5)
    ends = [_prose(100 + i, 12).split() for i in range(6)]
    rows = [(i, " ".join([passage, *rng.choice(ends)[: rng.randint(0, 12)], *_prose(200 + i, rng.randint(5, 9)).split()])) for i in range(150)]
    expected = _component(_shingle_sets(rows), 80)
    assert 1 < len(set(expected.values())) < len(rows)
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), shingle_words=4)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == expected


def test_sets_with_too_small_a_common_passage_propose_no_pairs(spark):
    shared = [(s, i, 100 + i % 3, i, 85) for s in range(5) for i in range(300)]
    close = [(9, 1, 100, 1, 95), (9, 2, 110, 2, 96), (9, 3, 130, 3, 96)]
    rare = spark.createDataFrame(shared + close, "shingle BIGINT, id BIGINT, n BIGINT, group BIGINT, left BIGINT")
    kept = with_smallest_other(rare, 80).select("shingle", "id", "smallest.id").collect()
    assert sorted(map(tuple, kept)) == [(9, 1, 2), (9, 2, 1)]
    assert [tuple(r) for r in pairs_of_groups(rare.where("shingle = 9"), 80).collect()] == [(1, 2)]


def test_later_occurrences_of_three_lines_go(spark):
    passage = "This line is shared by some. So is this other line. And this one too."
    rows = [(1, f"Alone at first. {passage}"), (2, f"{passage} Something new."), (3, None), (4, ""), (5, "One line"), (None, passage)]
    table = spark.createDataFrame([(i, t, "a", 7) for i, t in rows], "doc_id BIGINT, text STRING, lines STRING, n_lines_removed INT")
    found = {r["doc_id"]: (r["text"], r["n_lines_removed"], r["lines"]) for r in remove_repeated_lines(table).collect()}
    assert found[1] == (rows[0][1], 0, "a") and found[2] == (" Something new.", 3, "a")
    assert found[3][0] is None and found[4][0] == "" and found[5][0] == "One line" and found[None][0] == passage


def test_gaps_between_lines_are_no_lines(spark):
    shared = "This one long sentence is in both of the texts and its neighbours differ."
    passage = "The first line of three.\nThen the second line.\n \nAnd last the third line."
    rows = [(1, f"Red.\n{shared}\nBlue."), (2, f"Green.\n{shared}\nWhite."), (3, f"One.\n{passage}\nTwo."), (4, f"Six.\n{passage}\nTen.")]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    texts = {r["doc_id"]: (r["text"], r["n_lines_removed"]) for r in found}
    assert texts == {1: (rows[0][1], 0), 2: (rows[1][1], 0), 3: (rows[2][1], 0), 4: ("Six.\n\nTen.", 3)}


def test_passages_of_short_lines_go_if_long_as_a_whole(spark):
    menu = "\n".join(["Home", "News", "Sport", "Travel", "Weather", "Music", "Films", "Books", "Contact"])
    rows = [(1, f"One page.\n{menu}"), (2, f"{menu}\nOther page."), (3, "Home\nNews\nSport\nA third page. ")]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    texts = {r["doc_id"]: (r["text"], r["n_lines_removed"]) for r in found}
    assert texts == {1: (rows[0][1], 0), 2: ("Other page.", 9), 3: (rows[2][1], 0)}


def test_reworded_questions_are_found_and_mere_likeness_is_not(spark):
    question = "A train leaves Boston at 5 km per hour and meets Anna after 5 hours near the old stone bridge."
    same = question.replace("Boston", "Lisbon").replace("5", "12")
    mixed = question.replace("5", "12", 1)  # one value of the question for two in the text
    rows = [(1, f"Before. {question}"), (2, f"{same} After."), (3, mixed), (4, _prose(5, 90)), (5, None), (6, question.lower())]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    benchmark = spark.createDataFrame([(9, question), (10, None), (11, "Short.")], "item_id BIGINT, text STRING")
    found = {(r["doc_id"], r["item_id"]): r["reworded"] for r in benchmark_leaks(docs, benchmark).collect()}
    assert found == {(1, 9): False, (2, 9): True, (6, 9): False}


def test_longer_names_and_short_questions_are_found(spark):
    question = "Every day in Paris a baker named Anna sells bread to Boris who then drives to Rome for lunch."
    longer = question.replace("Paris", "New York").replace("Anna", "Mary Ann O'Neil").replace("Boris", "Jean-Luc Martin").replace("Rome", "Rio")
    rows = [(1, longer), (2, "They asked: who wrote the Odyssey? Nobody knew."), (3, "Who wrote the letter?"), (4, "It is 5 + 4, not 5 + 3.")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    items = [(7, question), (8, "Who wrote the Odyssey?"), (9, "5 + 3"), (10, "5 + 6"), (11, "?")]
    found = benchmark_leaks(docs, spark.createDataFrame(items, "item_id BIGINT, text STRING")).collect()
    assert {(r["doc_id"], r["item_id"], r["item_words"] == r["words_found"], r["reworded"]) for r in found} == {
        (1, 7, True, True),
        (2, 8, True, False),
        (4, 9, True, False),
    }


def test_empty_tables_give_empty_results(spark, docs, vocabulary, scratch):
    none = docs.limit(0)
    write_token_files(none, f"{scratch}/none", vocabulary)
    assert pack(none, vocabulary).count() == 0
    assert near_duplicate_groups(none).count() == 0
    assert remove_repeated_lines(none).count() == 0
    assert benchmark_leaks(none, none.selectExpr("doc_id AS item_id", "text")).count() == 0
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_a_common_opening_makes_no_pairs_and_hides_no_leak(spark):
    """Made-up questions that begin alike, and documents that begin like them."""
    opening = "which of the following best describes the"
    questions = [f"{opening} {_prose(1_000 + i, 12).lower().replace('.', '')}" for i in range(60)]
    texts = [f"{opening} {_prose(2_000 + i, 40).lower()}" for i in range(60)]
    texts += [f"{_prose(3_000, 30)} {questions[7]} {_prose(3_001, 30)}", f"{opening} so {questions[9].removeprefix(opening)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    items = spark.createDataFrame(list(enumerate(questions)), "item_id BIGINT, text STRING")
    found = {(r["doc_id"], r["item_id"]): r["words_found"] for r in benchmark_leaks(docs, items).collect()}
    assert found == {(60, 7): 19, (61, 9): 19}
    written_pairs = max(glob.glob(f"{work_root(spark).removeprefix('file:')}/all-template-matches-*"), key=os.path.getmtime)
    assert spark.read.parquet(written_pairs).count() <= 6
