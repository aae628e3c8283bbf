"""Pack documents into fixed-length training sequences of a steady mixture.

Every source of documents is a queue of tokens. Sequences are filled by deficit
round-robin: each sequence takes from every queue its share of the capacity,
and what rounding leaves a queue short of is its deficit, which the next
sequence makes up. :class:`MixtureSchedule` states that rule in closed form: how many
tokens of a queue the first ``x`` tokens of the output hold. So a task can cut
any document without knowing what other tasks do, deficits carry over from
partition to partition, and no sequence but the last is ever padded.

Null texts count as empty; with an end id even those have one token. Rows with
equal ids are all packed. Null sources form a queue of their own. An empty
table gives no pieces.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicflow.llm import byte_words
from topicflow.llm.shared_tables import written
from topicflow.llm.token_files import with_end_id
from topicflow.llm.word_cached_tokenizer import process_tokenizer

_TOKENS = "task INT, doc_id BIGINT, queue STRING, before BIGINT, n BIGINT, ids BINARY"
PIECES = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, `offset` BIGINT, "
    "queue STRING, ids BINARY"
)


#: How many times longer the rounds are in which small queues take turns.
ROUND = 64


class MixtureSchedule:
    """Which token of which queue stands where.

    ``totals`` are the tokens of each queue; ``weights`` the target proportions
    (by default the totals, so all queues last to the end). When a queue runs
    dry, the others share its part in proportion to their weights.
    """

    def __init__(self, totals: list[int], weights: list[int] | None, capacity: int):
        self.total, self.capacity = sum(totals), capacity
        weights = weights or totals
        left = list(totals)
        self._at = [0]  # output position where each phase starts
        self._taken = [[0] * (len(totals) + 1)]  # by then, tokens of the first k queues
        while any(left):
            scarce = min((i for i, n in enumerate(left) if n), key=lambda i: left[i] / weights[i])
            takes = [
                min(n, left[scarce] * w // weights[scarce]) if n else 0 for n, w in zip(left, weights, strict=True)
            ]
            left = [n - t for n, t in zip(left, takes, strict=True)]
            self._at.append(self._at[-1] + sum(takes))
            self._taken.append([a + b for a, b in zip(self._taken[-1], accumulate(takes, initial=0), strict=True)])

    def _first_queues(self, k: int, x: int) -> int:
        """Tokens of the first ``k`` queues among the first ``x`` of the output."""
        phase = min(bisect_right(self._at, x), len(self._at) - 1) - 1
        begin, end = self._at[phase], self._at[phase + 1]
        before, after = self._taken[phase][k], self._taken[phase + 1][k]
        return before + (after - before) * (x - begin) // (end - begin)

    def taken(self, queue: int, sequence: int) -> int:
        """Tokens of a queue in the sequences before ``sequence``."""
        x = min(sequence * self.capacity, self.total)
        return self._first_queues(queue + 1, x) - self._first_queues(queue, x)

    def cut(self, queue: int, position: int, n: int) -> Iterator[tuple[int, int, int, int]]:
        """Cut the ``n`` tokens from ``position`` of a queue: start in the
        document, length, sequence, and offset in that sequence."""
        low, high = 0, -(-self.total // self.capacity)
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self.taken(queue, middle) <= position else (low, middle)
        sequence, done, begin = low, 0, self.taken(queue, low)
        while done < n:
            end = self.taken(queue, sequence + 1)
            length = min(end - position, n - done)
            if length > 0:
                x = sequence * self.capacity
                others = self._first_queues(queue, min(x + self.capacity, self.total)) - self._first_queues(queue, x)
                yield done, length, sequence, others + position - begin
                done, position = done + length, position + length
            sequence, begin = sequence + 1, end


class NestedSchedule:
    """A schedule in which small queues get their share too, only less often.

    A queue that is worth less than two tokens of a sequence would be cut to
    single tokens. Such queues share the place of the smallest other one, and a
    schedule with longer rounds says whose turn it is there: a small queue's deficit adds up over
    many sequences until a longer piece is due. Rounds grow until every queue has its turn.

    ``totals`` are tokens by queue, ``shares`` the target proportions, by default those of the totals.
    """

    def __init__(self, totals: dict[str | None, int], shares: dict[str | None, float] | None, capacity: int):
        whole = sum(totals.values())
        wanted = shares or totals
        least = 2 * sum(wanted[q] for q in totals) / capacity
        order = sorted(totals, key=lambda q: (q is None, q))
        large = order if capacity >= whole else [q for q in order if wanted[q] >= least]
        last = [min(large, key=lambda q: wanted[q])] if large else []
        last += [q for q in order if q not in set(large)]
        groups = [[q] for q in large if q != last[0]] + [last]
        self._numbers = {q: i for i, group in enumerate(groups) for q in group}
        weights = None
        if shares is not None:
            weights = [max(1, round(sum(shares[q] for q in group) * 10**9)) for group in groups]
        self._schedule = MixtureSchedule([sum(totals[q] for q in group) for group in groups], weights, capacity)
        self._turns, self._round = None, capacity * ROUND
        if len(last) > 1:
            self._turns = NestedSchedule({q: totals[q] for q in last}, shares, self._round)

    def cut(self, queue: str | None, position: int, n: int) -> Iterator[tuple[int, int, int, int]]:
        """Cut the ``n`` tokens from ``position`` of a queue, see :meth:`MixtureSchedule.cut`."""
        number = self._numbers[queue]
        turns = [(0, n, 0, position)]
        if self._turns and queue in self._turns._numbers:
            turns = self._turns.cut(queue, position, n)
        for start, length, turn, at in turns:
            for after, part, sequence, offset in self._schedule.cut(number, turn * self._round + at, length):
                yield start + after, part, sequence, offset


def _tokens(tokenizer_path: str, end_id: int | None, lower: bool, own: frozenset | None):
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = process_tokenizer(tokenizer_path, lower)
        task, used = TaskContext.get().partitionId(), {}
        for batch in batches:
            for start, stop in byte_words.slices(batch["text"]):
                part = batch.slice(start, stop - start)
                ids, firsts = with_end_id(*tokenizer.encode(part["text"]), end_id)
                lengths = np.diff(firsts)
                queues = [s if own is None or s in own else None for s in part["source"].to_pylist()]
                before = []
                for queue, n in zip(queues, lengths.tolist(), strict=True):
                    before.append(used.get(queue, 0))
                    used[queue] = before[-1] + n
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(part), [None, pa.py_buffer(firsts * 4), pa.py_buffer(ids.astype("<u4"))]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(part), task, np.int32)),
                        part["doc_id"],
                        pa.array(queues, pa.string()),
                        pa.array(before, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        data.cast(pa.binary()),
                    ],
                    ["task", "doc_id", "queue", "before", "n", "ids"],
                )

    return tokens


def _pieces(schedule: NestedSchedule):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = ["doc_id", "queue", "position", "n", "ids"]
            rows = list(zip(*(batch[name].to_pylist() for name in names), strict=True))
            for at in range(0, len(rows), 500):
                out: list[list] = [[] for _ in range(8)]
                for doc_id, queue, position, n, ids in rows[at : at + 500]:
                    for start, length, sequence, offset in schedule.cut(queue, position, n):
                        piece = ids[4 * start : 4 * (start + length)]
                        for column, value in zip(
                            out, (doc_id, start, length, n, sequence, offset, queue, piece), strict=True
                        ):
                            column.append(value)
                kinds = [pa.int64()] * 6 + [pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, k) for v, k in zip(out, kinds, strict=True)],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "queue", "ids"],
                )

    return pieces


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int | None = None,
    capacity: int = 2048,
    targets: dict[str, float] | None = None,
    lower: bool = False,
) -> DataFrame:
    """Cut ``docs`` (doc_id, text, source) into pieces and place each in a sequence.

    ``targets`` gives wanted token proportions by source; sources it leaves out
    share one further queue, which gets two tokens of every sequence beside them. Without
    targets every sequence mirrors the whole corpus. The plan has an entry for each source.
    ``ids`` of a piece are little-endian unsigned 32-bit integers.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), "text", F.col("source").cast("string"))
    own = None if targets is None else frozenset(targets)
    tokens = written(docs.mapInArrow(_tokens(tokenizer_path, end_id, lower, own), _TOKENS), "mixture-tokens")

    by_task = tokens.groupBy("task", "queue").agg(F.sum("n").alias("tokens"))
    earlier = Window.partitionBy("queue").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = written(by_task.withColumn("earlier", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))), "queue-parts")
    totals = {r["queue"]: r["n"] for r in by_task.groupBy("queue").agg(F.sum("tokens").alias("n")).collect()}
    if not sum(totals.values()):
        return spark.createDataFrame([], PIECES)

    shares = None
    if targets is not None:
        shares = {q: targets[q] / sum(targets.values()) if q in targets else 2 / capacity for q in totals}
    schedule = NestedSchedule(totals, shares, capacity)

    placed = tokens.join(
        by_task.select("task", F.col("queue").alias("of"), "earlier"),
        (tokens["task"] == by_task["task"]) & tokens["queue"].eqNullSafe(F.col("of")),
    ).select("doc_id", "queue", (F.col("before") + F.col("earlier")).alias("position"), "n", "ids")
    return placed.mapInArrow(_pieces(schedule), PIECES)


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, ids (joined), n_tokens."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"), F.sum("length").alias("n_tokens"))
