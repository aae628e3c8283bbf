"""Labelled texts that probably have the wrong label.

Naive Bayes only keeps sums, so a text's own share can be taken off exactly:
every text is scored by the model of all others, without fitting one for each.
All copies of a text are left out together, as each would vouch for the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.functions.vectors import vector_entries
from topicflow.operators.naive_bayes import ClassTotals

#: Smaller differences than this are taken for rounding.
_LEAST_GAP = 1e-6


def _scores(texts: pd.DataFrame, totals: ClassTotals) -> np.ndarray:
    """Log scores (texts, classes) of texts with feature arrays ``index`` and ``value`` and
    ``copies`` per class, each by the totals without its copies."""
    lengths = texts["index"].map(len).to_numpy()
    of = np.repeat(np.arange(len(texts)), lengths)
    index, value = (np.concatenate(texts[c].to_list()) for c in ("index", "value"))
    copies = np.stack(texts["copies"].to_list()).astype(float)
    size = np.bincount(of, value, len(texts))
    counts = totals.counts[:, index].T - copies[of] * value[:, None]
    parts = np.log(counts + 1) * value[:, None]
    scores = np.stack([np.bincount(of, part, len(texts)) for part in parts.T], axis=1)
    left = totals.counts.sum(axis=1) - copies * size[:, None]
    return scores - size[:, None] * np.log(left + totals.counts.shape[1]) + np.log(totals.rows - copies + 1)


def doubtful_labels(rows: DataFrame, totals: ClassTotals, text: str = "sentence") -> DataFrame:
    """Rows whose label isn't the one with the highest score: all columns of
    ``rows`` but features, with ``suggested`` and ``gap`` (the difference of the scores).

    ``rows`` has label, features and the text column, ``totals`` are those of all rows. Rows without features are
    never reported. Each distinct text is scored once.
    """
    k = len(totals.rows)
    copies = [F.count(F.when(F.col("label") == c, 1)) for c in range(k)]
    entries = vector_entries("features")
    texts = rows.select(text, "label", entries.alias("entries")).where(F.size("entries") > 0)
    texts = texts.groupBy(text).agg(F.first("entries").alias("entries"), F.array(*copies).alias("copies"))
    texts = texts.select(text, F.col("entries.index").alias("index"), F.col("entries.value").alias("value"), "copies")

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                scores = _scores(batch, totals)
                gaps = scores.max(axis=1, keepdims=True) - scores
                held = np.stack(batch["copies"].to_list()) > 0
                row, label = np.nonzero(held & (gaps > _LEAST_GAP))
                found = {text: batch[text].to_numpy()[row], "label": label.astype(float)}
                yield pd.DataFrame({**found, "suggested": scores.argmax(axis=1)[row].astype(float), "gap": gaps[row, label]})

    doubtful = texts.mapInPandas(check, f"`{text}` STRING, label DOUBLE, suggested DOUBLE, gap DOUBLE")
    return rows.drop("features").join(doubtful, [text, "label"])
