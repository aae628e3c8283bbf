"""Bounded random samples of labelled rows for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STEPS = 1_000_000
#: More values than this are no classes to learn; sampling them is an error.
MOST_LABELS = 10_000


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: one in five, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def sample_per_label(rows: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each value of ``label``, or all if there are fewer.

    Rows are drawn by a hash of ``doc_id``, so the sample is the same each time.
    The share of each label is sent to all tasks, so no text is moved before it is drawn.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().limit(MOST_LABELS + 1).collect()
    if len(counts) > MOST_LABELS:
        raise ValueError(f"{label} has more than {MOST_LABELS} values")
    schema = T.StructType([T.StructField("of", rows.schema[label].dataType), T.StructField("share", T.DoubleType())])
    shares = rows.sparkSession.createDataFrame([(of, most * _STEPS / n) for of, n in counts], schema)
    drawn = rows.join(F.broadcast(shares), F.col(label) == F.col("of"))
    return drawn.where(F.pmod(F.xxhash64("doc_id"), F.lit(_STEPS)) < F.col("share")).select(*rows.columns)
