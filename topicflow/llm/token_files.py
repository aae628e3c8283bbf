"""Token ids of a corpus in compact files, in document order.

:func:`write_token_files` encodes every text, counts the ids of the whole
corpus, derives one canonical Huffman code from the counts and writes blocks of
coded documents. :func:`read_token_files` gives the ids of each document back.

Layout of a token folder:

- ``code``: one row, the code length of every id. The codes follow from it.
- ``blocks/shard=N``: the N-th range of document ids, so the order of folders is
  the order of documents. Each row is a block that is decoded on its own: its
  number in the shard, its documents and their id counts, the ids before it in
  the corpus, the coded bits and the bit offset of every 64th id.

Texts that are null count as empty; with an end id even those have one id. Rows
with equal or null ids are all kept, null ids first. An empty table gives an
empty folder. Columns other than the id and the text aren't read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm import byte_words, huffman
from topicflow.llm.shared_tables import written
from topicflow.llm.word_cached_tokenizer import process_tokenizer

#: A block is closed once it holds so many ids. A longer document is one block.
BLOCK_IDS = 1 << 18

_RAW = "shard INT, block INT, before BIGINT, n_ids BIGINT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, ids BINARY"
_CODED = (
    "shard INT, block INT, start BIGINT, n_ids BIGINT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, "
    "bit_offsets ARRAY<BIGINT>, payload BINARY"
)


def with_end_id(ids: np.ndarray, firsts: np.ndarray, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each text, and the new index of each text's first id."""
    if end_id is None:
        return ids, firsts
    return np.insert(ids, firsts[1:], end_id), firsts + np.arange(len(firsts))


def _blocks_of_ids(tokenizer_path: str, end_id: int | None, lower: bool):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = process_tokenizer(tokenizer_path, lower)
        shard, block, before = TaskContext.get().partitionId(), 0, 0
        docs, lengths, held, size = [], [], [], 0

        def row() -> pa.RecordBatch:
            ids = np.concatenate(held).astype("<u2" if max(x.max(initial=0) for x in held) < 1 << 16 else "<u4")
            values = [shard, block, before, size, docs, lengths, ids.tobytes()]
            names = ["shard", "block", "before", "n_ids", "doc_ids", "lengths", "ids"]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names)

        for batch in batches:
            for start, stop in byte_words.slices(batch["text"]):
                part = batch.slice(start, stop - start)
                ids, firsts = with_end_id(*tokenizer.encode(part["text"]), end_id)
                keys = part["doc_id"].to_pylist()
                cut = 0
                while cut < len(keys):
                    upto = int(np.searchsorted(firsts, firsts[cut] + BLOCK_IDS - size, "left"))
                    upto = min(len(keys), max(upto, cut + 1))
                    docs += keys[cut:upto]
                    lengths += np.diff(firsts[cut : upto + 1]).tolist()
                    held.append(ids[firsts[cut] : firsts[upto]])
                    size += int(firsts[upto] - firsts[cut])
                    cut = upto
                    if size >= BLOCK_IDS:
                        yield row()
                        block, before = block + 1, before + size
                        docs, lengths, held, size = [], [], [], 0
        if docs:
            yield row()

    return blocks


def _ids_of(row_ids: bytes, n: int) -> np.ndarray:
    return np.frombuffer(row_ids, "<u2" if len(row_ids) == 2 * n else "<u4").astype(np.int32)


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for ids, n in zip(batch["ids"].to_pylist(), batch["n_ids"].to_pylist(), strict=True):
            found = np.bincount(_ids_of(ids, n))
            wide = max(len(found), len(counts))
            counts = np.pad(counts, (0, wide - len(counts))) + np.pad(found, (0, wide - len(found)))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used], pa.int64())], ["id", "n"])


def _coded_blocks(lengths: np.ndarray, shard_starts: dict[int, int]):
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = huffman.canonical_codes(lengths)
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                payload, offsets = huffman.encode(_ids_of(row["ids"][0].as_py(), row["n_ids"][0].as_py()), lengths, codes)
                start = row["before"][0].as_py() + shard_starts[row["shard"][0].as_py()]
                columns = {name: row[name] for name in ("shard", "block", "n_ids", "doc_ids", "lengths")}
                columns |= {"start": pa.array([start], pa.int64()), "payload": pa.array([payload], pa.binary())}
                columns["bit_offsets"] = pa.array([offsets], pa.list_(pa.int64()))
                names = [part.split()[0] for part in _CODED.split(", ")]
                yield pa.RecordBatch.from_arrays([columns[name] for name in names], names)

    return coded


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int | None = None, lower: bool = False
) -> None:
    """Write the ids of ``docs`` (doc_id, text) to ``folder``, which must not exist yet.

    ``tokenizer_path`` is a file of the ``tokenizers`` library that all workers
    can read. ``lower`` suits vocabularies that fold case.
    """
    spark = docs.sparkSession
    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    raw = written(ordered.mapInArrow(_blocks_of_ids(tokenizer_path, end_id, lower), _RAW), "token-ids")
    counted = raw.select("ids", "n_ids").mapInArrow(_count_ids, "id BIGINT, n BIGINT").groupBy("id").sum("n").collect()
    counts = np.zeros(max((r[0] for r in counted), default=-1) + 1, np.int64)
    for token, n in counted:  # one row per entry of the vocabulary at most
        counts[token] = n
    lengths = huffman.code_lengths(counts)
    shard_starts, total = {}, 0
    for shard, n in sorted(map(tuple, raw.groupBy("shard").agg(F.sum("n_ids")).collect())):
        shard_starts[shard], total = total, total + n
    spark.createDataFrame([(lengths.tobytes(),)], "code_lengths BINARY").coalesce(1).write.parquet(f"{folder}/code")
    raw.mapInArrow(_coded_blocks(lengths, shard_starts), _CODED).write.partitionBy("shard").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it),
    n_tokens, and ids as little-endian unsigned 32-bit integers."""
    lengths = np.frombuffer(spark.read.parquet(f"{folder}/code").first()[0], np.uint8)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = huffman.decoding_table(lengths)
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                n = np.array(row["lengths"].values.slice(row["lengths"].offsets[0].as_py(), len(row["lengths"][0])))
                offsets = np.array(row["bit_offsets"][0].as_py(), np.int64)
                ids = huffman.decode(row["payload"][0].as_py(), offsets, row["n_ids"][0].as_py(), table)
                ends = np.concatenate([[0], np.cumsum(n)])
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(n), [None, pa.py_buffer(ends * 4), pa.py_buffer(ids.astype("<u4"))]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"][0].as_py(), pa.int64()),
                        pa.array(ends[:-1] + row["start"][0].as_py()),
                        pa.array(n, pa.int64()),
                        data.cast(pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    blocks = spark.read.schema(_CODED).parquet(f"{folder}/blocks")
    return blocks.mapInArrow(decoded, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY")
