"""How the tokens of two tokenizers correspond, counted over a whole corpus.

Both tokenizers cut a text in places of their own. Where both cut, a group of
tokens ends; within a group, each pair of tokens that share a byte is linked. A
first pass counts the links of every pair of token ids. A second one aligns the
documents again and looks up how common their links are, and which are the
most common ones of their token.

The pairs that occur are numbered by minimal perfect hashing. So each task's
counts are one dense vector without keys, vectors are added up in a tree, and
the sum is looked up by number. If there are too many pairs to send to every
task, ids are dealt into parts that go one after another.

Neither tokenizer joins a space to the word before it. Documents are therefore
cut there, and each distinct piece is tokenized and aligned once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm import byte_words
from topicflow.llm.perfect_hash import PerfectHash
from topicflow.llm.shared_tables import written

#: Pairs whose numbers and counts go to every task at once (about 20 bytes each).
MOST_PAIRS = 8_000_000
#: Counts in a row of a summed vector, and partial sums of a row in the first level of the tree.
_BLOCK, _BRANCHES = 16_384, 32
_ID_BITS = 32
_MOST_FORMS = 1_000_000


def _byte_alphabet() -> dict[str, int]:
    """The visible characters that byte-level vocabularies write for the 256 bytes:
    printable Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    printable = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Strings:
    """Byte strings by number, to be joined many at a time."""

    def __init__(self, strings: list[bytes]):
        self._strings = strings
        self.lengths = np.array([len(string) for string in strings])
        self._data = np.frombuffer(b"".join(strings), np.uint8)
        self._starts = np.cumsum(self.lengths) - self.lengths

    def join(self, numbers: list[int]) -> bytes:
        return b"".join([self._strings[i] for i in numbers])

    def gather(self, numbers: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The strings behind one another, and the length of each."""
        lengths = self.lengths[numbers]
        begin = np.cumsum(lengths) - lengths
        return self._data[np.arange(lengths.sum()) + np.repeat(self._starts[numbers] - begin, lengths)].tobytes(), lengths


class AlignedForms:
    """Pieces of text with their tokens by both tokenizers, each aligned once.

    ``byte_level`` is a byte-level BPE file of the ``tokenizers`` library,
    ``pieces`` a sentencepiece model.
    """

    def __init__(self, byte_level: str, pieces: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(byte_level)
        self._a.encode_special_tokens = True  # such strings in a text are ordinary text
        self._b = SentencePieceProcessor(model_file=pieces)
        alphabet = _byte_alphabet()
        entries = self._a.get_vocab(False)
        a_bytes = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            if all(c in alphabet for c in entry):
                a_bytes[i] = bytes(alphabet[c] for c in entry)
        b_bytes = [
            bytes([i - self._b.piece_to_id("<0x00>")]) if self._b.is_byte(i) else self._b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self._b.vocab_size())
        ]
        self._a_bytes, self._b_bytes = _Strings(a_bytes), _Strings(b_bytes)
        most = max(len(a_bytes), len(b_bytes))
        #: Each id in decimal digits, followed by one of the three marks.
        self._decimals = _Strings([b"%d%c" % (i, mark) for mark in b",|;" for i in range(most)])
        self._n_decimals = most
        self._space = self._b.piece_to_id("▁")
        self.forget()

    def forget(self) -> None:
        self._forms = np.empty(0, np.uint64)
        self._slots = np.empty(0, np.int64)
        #: For each piece its groups as text, closed by a semicolon each.
        self.groups: list[bytes] = []
        #: For each piece: tokens by either tokenizer, groups, links, and 1 if its bytes don't come back.
        self.sizes = np.empty((0, 5), np.int64)
        self.links = np.empty(0, np.uint64)
        self.link_starts = np.zeros(1, np.int64)

    def slots(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of each piece of the texts, in order, and the index of each text's first piece."""
        spaced = pc.binary_join_element_wise(pa.scalar(" ", texts.type), texts.fill_null(""), pa.scalar("", texts.type))
        data, offsets = byte_words.text_buffer(spaced)
        starts = _borders(data, offsets)
        ends = np.append(starts[1:], len(data))
        forms, first, form_of = np.unique(byte_words.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._forms) > _MOST_FORMS:
            self.forget()
        at = np.searchsorted(self._forms, forms)
        known = np.zeros(len(forms), bool)
        inner = at < len(self._forms)
        known[inner] = self._forms[at[inner]] == forms[inner]
        slots = np.empty(len(forms), np.int64)
        slots[known] = self._slots[at[known]]
        new = np.flatnonzero(~known)
        if len(new):
            slots[new] = self._add([data[starts[i] : ends[i]].tobytes() for i in first[new]])
            self._forms = np.insert(self._forms, at[new], forms[new])
            self._slots = np.insert(self._slots, at[new], slots[new])
        return slots[form_of], np.searchsorted(starts, offsets)

    def _add(self, pieces: list[bytes]) -> np.ndarray:
        """Tokenize and align new pieces, and give their numbers."""
        texts = [piece.decode(errors="replace") for piece in pieces]
        a_ids = [e.ids for e in self._a.encode_batch_fast(texts, add_special_tokens=False)]
        # The model puts a space before every text, which stands for the one that the piece begins with.
        b_ids = [ids or [self._space] for ids in self._b.encode([text[1:] for text in texts], num_threads=1)]
        whole = np.array(
            [self._a_bytes.join(a) == piece == self._b_bytes.join(b) for a, b, piece in zip(a_ids, b_ids, pieces, strict=True)]
        )
        empty: list[int] = []
        a_ids, b_ids = ([ids if ok else empty for ids, ok in zip(side, whole, strict=True)] for side in (a_ids, b_ids))
        n_a, n_b = (np.array([len(ids) for ids in side]) for side in (a_ids, b_ids))
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a_ids, b_ids))
        # All pieces lie behind one another; a token ends at the same byte for both tokenizers where a group ends.
        a_end, b_end = np.cumsum(self._a_bytes.lengths[a]), np.cumsum(self._b_bytes.lengths[b])
        ends = np.zeros(int(a_end[-1]) + 1 if len(a) else 1, np.int8)
        ends[a_end] += 1
        ends[b_end] += 2
        cuts = np.flatnonzero(ends)
        both = ends[cuts] == 3
        link_a, link_b = (np.cumsum(ends[cuts] & bit > 0) - (ends[cuts] & bit > 0) for bit in (1, 2))
        of_link = np.repeat(np.arange(len(pieces)), n_a)[link_a]
        n_links = np.bincount(of_link, minlength=len(pieces))
        n_groups = np.bincount(of_link[both], minlength=len(pieces)) if len(a) else n_links
        # In text, the first tokens of a group come before its second ones.
        group_end_a, group_end_b = link_a[both] + 1, link_b[both] + 1
        group_a, group_b = np.searchsorted(group_end_a, np.arange(len(a)), "right"), np.searchsorted(group_end_b, np.arange(len(b)), "right")
        text = np.empty(len(a) + len(b), np.int64)
        text[np.arange(len(a)) + np.append(0, group_end_b)[group_a]] = a
        text[np.arange(len(b)) + np.append(group_end_a, 0)[group_b]] = b
        text[group_end_a + np.append(0, group_end_b)[: len(group_end_a)] - 1] += self._n_decimals
        text[group_end_a + group_end_b - 1] += 2 * self._n_decimals
        data, lengths = self._decimals.gather(text)
        at = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(n_a + n_b))].tolist()

        before = len(self.groups)
        self.groups += [data[start:stop] for start, stop in pairwise(at)]
        self.sizes = np.concatenate([self.sizes, np.stack([n_a, n_b, n_groups, n_links, ~whole], axis=1)])
        self.links = np.concatenate([self.links, (b[link_b] << _ID_BITS | a[link_a]).astype(np.uint64)])
        self.link_starts = np.append(self.link_starts, self.link_starts[-1] + np.cumsum(n_links))
        return np.arange(before, len(self.groups))

    def links_of(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All links of the given pieces, and for each link the index of its piece in ``slots``."""
        lengths = self.link_starts[slots + 1] - self.link_starts[slots]
        of = np.repeat(np.arange(len(slots)), lengths)
        first = np.cumsum(lengths) - lengths
        return self.links[np.arange(len(of)) - first[of] + self.link_starts[slots][of]], of


def _borders(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start: each text, and each space right after a character that
    is surely no white space, judged by the first byte of the character."""
    spaces = np.flatnonzero(data == 32)
    spaces = spaces[spaces >= 4]
    back = [data[spaces - k] for k in range(1, 5)]
    visible = (back[0] > 32) & (back[0] < 127)
    two = (back[0] >= 0x80) & (back[1] >= 0xC3) & (back[1] <= 0xDF)
    three = (back[0] >= 0x80) & (back[1] >= 0x80) & (back[1] < 0xC0) & (back[2] >= 0xE4) & (back[2] <= 0xEF)
    four = (back[0] >= 0x80) & (back[3] >= 0xF0)
    cut = np.zeros(len(data), bool)
    cut[offsets[:-1]] = cut[spaces[visible | two | three | four]] = True
    return np.flatnonzero(cut)


@lru_cache(maxsize=1)
def _process_forms(byte_level: str, pieces: str) -> AlignedForms:
    """Aligned pieces that later tasks of the same process find again."""
    return AlignedForms(byte_level, pieces)


def _aligned(texts: pa.Array, forms: AlignedForms) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows in slices: first and last row, pieces, index of each row's first piece, and which rows have tokens."""
    for start, stop in byte_words.slices(texts):
        part = texts.slice(start, stop - start)
        slots, firsts = forms.slots(part)
        broken = np.concatenate([[0], np.cumsum(forms.sizes[slots, 4])])
        filled = pc.fill_null(pc.greater(pc.binary_length(part), 0), False).to_numpy(zero_copy_only=False)
        yield start, stop, slots, firsts, filled & (np.diff(broken[firsts]) == 0)


def _summed_by_key(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)


def link_counts(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """(pair, n) of the links in ``docs`` (text), summed within each task; ``pair`` is b << 32 | a."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forms = _process_forms(byte_level, pieces)
        keys, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for batch in batches:
            for _, _, slots, firsts, has_tokens in _aligned(batch["text"], forms):
                used, n = np.unique(slots[np.repeat(has_tokens, np.diff(firsts))], return_counts=True)
                links, of = forms.links_of(used)
                keys.append(links)
                counts.append(n[of])
            if sum(map(len, keys)) > 2_000_000:
                keys, counts = ([part] for part in _summed_by_key(keys, counts))
        found, n = _summed_by_key(keys, counts)
        for i in range(0, len(found), 1 << 18):
            yield pa.RecordBatch.from_pydict({"pair": found[i : i + (1 << 18)].astype(np.int64), "n": n[i : i + (1 << 18)]})

    return docs.select("text").mapInArrow(count, "pair BIGINT, n BIGINT")


def _count_vector(counts: DataFrame, numbers: PerfectHash) -> np.ndarray:
    """The sum of ``counts`` (pair, n) for each numbered pair."""
    shared = counts.sparkSession.sparkContext.broadcast(numbers)

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        vector = np.zeros(-(-len(numbers) // _BLOCK) * _BLOCK, np.int64)
        for batch in batches:
            at = numbers.look_up(batch["pair"].to_numpy())
            np.add.at(vector, at[at >= 0], batch["n"].to_numpy()[at >= 0])
        branch = TaskContext.get().partitionId() % _BRANCHES
        for block, part in enumerate(vector.reshape(-1, _BLOCK)):
            if part.any():
                yield pa.RecordBatch.from_pydict({"branch": [branch], "block": [block], "counts": [part.tobytes()]})

    def added(key: tuple, rows: pa.Table) -> pa.Table:
        total = np.zeros(_BLOCK, np.int64)
        for part in rows["counts"]:
            total += np.frombuffer(part.as_py(), np.int64)
        return pa.table({"branch": [0], "block": rows["block"][:1], "counts": [total.tobytes()]})

    schema = "branch BIGINT, block BIGINT, counts BINARY"
    parts = counts.mapInArrow(dense, schema).groupBy("block", "branch").applyInArrow(added, schema)
    vector = np.zeros(-(-len(numbers) // _BLOCK) * _BLOCK, np.int64)
    for row in parts.groupBy("block").applyInArrow(added, schema).collect():
        vector[row["block"] * _BLOCK :][:_BLOCK] = np.frombuffer(row["counts"], np.int64)
    shared.unpersist()
    return vector[: len(numbers)]


def align(docs: DataFrame, byte_level: str, pieces: str, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_a and n_b tokens, n_groups,
    n_links, n_best (links that are the most common one of their second token), count_sum (how
    often the linked pairs are linked in the corpus, summed over links), and groups_sha256.

    Special tokens' strings are plain text. Texts that are null or empty, or
    that a tokenizer doesn't give back byte by byte, have zeros and an empty
    ``groups_sha256``, and add nothing to the counts. Repeated rows each count.
    """
    counts = written(link_counts(docs, byte_level, pieces), "token-links")
    distinct = written(counts.select("pair").distinct(), "token-pairs")
    parts = max(1, -(-distinct.count() // most_pairs))
    part = F.pmod(F.xxhash64(F.shiftright("pair", _ID_BITS)), F.lit(parts))
    key = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.lit(0).cast("bigint").alias("n_best"), F.lit(0).cast("bigint").alias("count_sum"))
    for i in range(parts):
        pairs = distinct.where(part == i).toPandas()["pair"].to_numpy()
        numbers = PerfectHash(np.sort(pairs))
        vector = _count_vector(counts.where(part == i), numbers)
        rows = _with_counts(rows, byte_level, pieces, numbers, vector, key, last=i == parts - 1)
        if i < parts - 1:
            rows = written(rows, "token-link-sums")
    return rows


def _with_counts(
    rows: DataFrame, byte_level: str, pieces: str, numbers: PerfectHash, vector: np.ndarray, key: str, last: bool
) -> DataFrame:
    """Add what the numbered pairs contribute to n_best and count_sum; the last time, in place of the text, all else."""
    second = (numbers.keys >> np.uint64(_ID_BITS)).astype(np.int64)
    most = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, second, vector)
    shared = rows.sparkSession.sparkContext.broadcast((numbers, vector, vector == most[second]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forms = _process_forms(byte_level, pieces)
        numbers, vector, best = shared.value
        for batch in batches:
            for start, stop, slots, firsts, has_tokens in _aligned(batch["text"], forms):
                used, at = np.unique(slots, return_inverse=True)
                links, of = forms.links_of(used)
                number = numbers.look_up(links)
                known = number >= 0
                sums = np.zeros((len(used), 2), np.int64)
                np.add.at(sums, of[known], np.stack([best[number[known]], vector[number[known]]], axis=1))
                values = np.concatenate([sums[at], forms.sizes[slots, :4]], axis=1)
                totals = np.concatenate([np.zeros((1, 6), np.int64), np.cumsum(values, axis=0)])
                totals = np.diff(totals[firsts], axis=0) * has_tokens[:, None]
                given = batch.slice(start, stop - start)
                found = {
                    "doc_id": given["doc_id"],
                    "n_best": totals[:, 0] + given["n_best"].to_numpy(),
                    "count_sum": totals[:, 1] + given["count_sum"].to_numpy(),
                }
                if last:
                    found |= {name: totals[:, i] for i, name in enumerate(("n_a", "n_b", "n_groups", "n_links"), 2)}
                    found["groups_sha256"] = [
                        hashlib.sha256(b"".join([forms.groups[i] for i in slots[a:b].tolist()])[:-1]).hexdigest() if full else ""
                        for a, b, full in zip(firsts[:-1].tolist(), firsts[1:].tolist(), has_tokens, strict=True)
                    ]
                else:
                    found["text"] = given["text"]
                yield pa.RecordBatch.from_pydict(found)

    sums = f"doc_id {key}, n_best BIGINT, count_sum BIGINT"
    rest = "n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, groups_sha256 STRING" if last else "text STRING"
    return rows.mapInArrow(look_up, f"{sums}, {rest}")
