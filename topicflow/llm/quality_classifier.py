"""Score the quality of texts by logistic regression on hashed word n-grams.

Each word counts as itself and by its shape (``Aa.`` for ``Rome.``, ``A!`` for
``WOW!!``, with a mark if it repeats the word before), and so do pairs of
neighbouring words. All these n-grams are hashed into one vector of relative
frequencies. Weights are learnt with follow-the-regularised-leader updates,
in several shards whose weights are averaged. A score is a sparse dot product
over the whole text, put through the logistic function.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.llm import byte_words
from topicflow.llm.labelled_samples import sample_per_label

BITS = 18
#: Rows of each label that the model learns from.
SAMPLE_DOCS = 8000
SHARDS, EPOCHS = 4, 10
#: Follow-the-regularised-leader: learning rate, its delay, and both penalties.
RATE, DELAY, L1, L2 = 2.0, 0.05, 1e-5, 1e-4

_CLASSES = np.arange(256, dtype=np.uint8)
_CLASSES[48:58] = ord("0")
_CLASSES[65:91] = ord("A")
_CLASSES[97:123] = _CLASSES[128:] = ord("a")


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of each text, four for each word, and the index
    of each text's first one."""
    data, offsets = byte_words.text_buffer(texts)
    starts, ends, firsts = byte_words.word_spans(data, offsets)
    words = byte_words.span_hashes(byte_words._LOWER[data], starts, ends)
    kinds = _CLASSES[data]
    changes = np.ones(len(data), bool)
    changes[1:] = kinds[1:] != kinds[:-1]
    changes[starts] = True
    place = np.concatenate([[0], np.cumsum(changes)])
    shapes = byte_words.span_hashes(kinds[changes], place[starts], place[ends])
    same = np.zeros(len(words), bool)
    same[1:] = words[1:] == words[:-1]
    same[firsts[:-1][firsts[:-1] < len(words)]] = False
    shapes = byte_words.mix(shapes + same.astype(np.uint64))
    pairs = []
    for codes in (words, shapes):
        after = np.zeros_like(codes)  # the last word of a text has no neighbour
        after[:-1] = codes[1:]
        lasts = firsts[1:][firsts[1:] > 0] - 1
        after[lasts] = 0
        pairs.append(byte_words.mix(codes * np.uint64(0x9E3779B97F4A7C15) + after))
    grams = np.stack([words, shapes, *pairs], axis=1).reshape(-1)
    return (grams >> np.uint64(64 - BITS)).astype(np.int64), firsts * 4


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    pull = np.maximum(np.abs(z) - L1, 0)
    return -np.sign(z) * pull / ((DELAY + np.sqrt(n)) / RATE + L2)


def follow_regularised_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int) -> np.ndarray:
    """Weights after passes over ``rows`` (buckets, frequencies); the last one is the constant."""
    size = (1 << BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    order = np.random.default_rng(5)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            w = _weights(z[at], n[at])
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - labels[i]) * x
            step = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / RATE
            z[at] += g - step * w
            n[at] += g * g
    return _weights(z, n)


def _train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, labels = [], []
    for batch in batches:
        for start, stop in byte_words.slices(batch["text"]):
            part = batch.slice(start, stop - start)
            grams, firsts = ngrams(part["text"])
            labels += part["label"].to_pylist()
            for a, b in zip(firsts[:-1], firsts[1:], strict=True):
                at, counts = np.unique(grams[a:b], return_counts=True)
                rows.append((np.append(at, 1 << BITS), np.append(counts / max(b - a, 1), 0.1)))
    if rows:
        weights = follow_regularised_leader(rows, np.array(labels), EPOCHS)
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["bucket", "weight"])


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> np.ndarray:
    """Learn weights from ``docs`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1).

    Rows without a label don't count; about ``sample_docs`` of each label do.
    Without any labelled document all weights are 0, and all scores 0.5.
    """
    labels = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("label IN (0, 1)")
    chosen = F.broadcast(sample_per_label(labels, "label", sample_docs))  # at most the two samples
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label").repartition(SHARDS, F.xxhash64("text"))
    sample = sample.sortWithinPartitions(F.xxhash64("text"), "text", "label")  # the weights depend on the order of rows
    summed = sample.mapInArrow(_train_shard, "bucket BIGINT, weight DOUBLE").groupBy("bucket").sum("weight").collect()
    weights = np.zeros((1 << BITS) + 1, np.float64)
    for bucket, weight in summed:  # as many rows as weights at most
        weights[bucket] = weight
    return weights / SHARDS


def scored_documents(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs``, whose ``text`` is judged, with a column ``score`` (0 to 1;
    higher: label 1 is likelier), which replaces any of that name.

    Whole texts count. Texts that are null or have no words have no n-grams, so
    they get the score of the constant alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    docs = docs.drop("score")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            for start, stop in byte_words.slices(batch["text"]):
                part = batch.slice(start, stop - start)
                grams, firsts = ngrams(part["text"])
                sums = np.concatenate([[0.0], np.cumsum(weights[grams])])
                means = np.diff(sums[firsts]) / np.maximum(np.diff(firsts), 1)
                scores = 1 / (1 + np.exp(-np.clip(means + 0.1 * weights[-1], -35, 35)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*part.schema.names, "score"])

    return docs.mapInArrow(scored, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and score of ``docs`` (doc_id, text), see :func:`scored_documents`."""
    return scored_documents(docs.select("doc_id", "text"), weights).select("doc_id", "score")
