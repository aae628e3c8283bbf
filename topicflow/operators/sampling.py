"""Class sizes, the class-balanced sample and the repeatable train/test split.

Balancing keeps ``n = min(cap, smallest class)`` rows of every class. A plain
``row_number`` window over each class would sort a whole class in one task,
and one class may hold a third of the corpus. Instead every row gets a
uniform hash order; a per-class prefix bound on that hash keeps slightly more
than ``n`` rows (a map-side filter, no shuffle), and the exact window runs on
those few survivors. The kept rows are exactly the ``n`` first rows of each
class in hash order, whatever the partitioning; if a bound ever keeps fewer
than ``n`` rows, that class is drawn again with a doubled bound, so the result
is exact and no window ever sorts more than about twice the rows it keeps.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicflow.functions import randomness
from topicflow.operators.labels import ClassList
from topicflow.workspace import materialize

DEFAULT_CAP = 10_000
TRAIN_PERCENT = 80


def class_counts(labelled: DataFrame, classes: ClassList) -> DataFrame:
    """Rows per listed class (0 for a class without rows): label, class_name, n."""
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    listed = classes.as_frame(labelled.sparkSession)
    return (
        listed.join(counts, "label", "left")
        .select("label", "class_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    )


def balanced_size(counts: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """One row: n = min(cap, smallest count), the smallest class, and the cap."""
    return counts.agg(
        F.least(F.min("n"), F.lit(cap).cast("bigint")).alias("n"),
        F.min_by("class_name", F.struct("n", "label")).alias("smallest_class"),
    ).withColumn("cap", F.lit(cap).cast("int"))


def _survivor_fraction(m: int, n: int, widen: int = 0) -> float:
    """Share of a class of ``m`` rows to keep so that about n + 6*sqrt(n) + 16
    survive, doubled ``widen`` times."""
    want = n + 6.0 * math.sqrt(n) + 16.0
    return (want / m if m else 1.0) * (2**widen)


def _bounded(labelled: DataFrame, order, fractions: dict[float, float]) -> DataFrame:
    """Rows whose hash prefix lies under their class's bound (a map-side filter)."""
    bound_of = F.try_element_at(
        F.create_map(
            *[x for label, f in fractions.items() for x in (F.lit(label), F.lit(randomness.hex_threshold(f)))]
        ),
        F.col("label"),
    )
    with_order = labelled.withColumn("_order", order)
    return with_order.where(F.substring(F.col("_order"), 1, 8) < bound_of)


def balanced_sample(
    labelled: DataFrame,
    counts: dict[float, int],
    n: int,
    seed: int = randomness.DEFAULT_SEED,
    key: str = "line_id",
) -> DataFrame:
    """Exactly ``n`` rows of every class, the first ``n`` in hash order.

    ``counts`` maps each label to its row count (from :func:`class_counts`).
    The few survivors of the hash bound are checkpointed (one pass over the
    input), so the exact ranking and any retry read them, not the corpus.
    """
    if n <= 0:
        return labelled.limit(0)
    order = randomness.sample_order(key, seed)
    survivors = materialize(_bounded(labelled, order, {lb: _survivor_fraction(m, n) for lb, m in counts.items()}))
    widen = 0
    while True:
        found = {r["label"]: r["m"] for r in survivors.groupBy("label").agg(F.count(F.lit(1)).alias("m")).collect()}
        short = [lb for lb, m in counts.items() if found.get(lb, 0) < min(n, m)]
        if not short or (widen and all(_survivor_fraction(counts[lb], n, widen) >= 1 for lb in short)):
            break  # complete, or the corpus has lost rows since it was counted
        # The bound kept too few rows of these classes (rare): double it and
        # draw them again; once the share reaches 1 the class is small anyway.
        widen += 1
        again = _bounded(labelled, order, {lb: _survivor_fraction(counts[lb], n, widen) for lb in short})
        survivors = materialize(survivors.where(~F.col("label").isin(short)).unionByName(again))
    rank = Window.partitionBy("label").orderBy(F.col("_order"), F.col(key))
    return survivors.withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") <= n).drop(
        "_rank", "_order"
    )


def train_test_split(
    df: DataFrame, seed: int = randomness.DEFAULT_SEED, key: str = "line_id", train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Add ``split`` = 'train' for about ``train_percent`` % of rows, else 'test'.

    Each row's side depends only on its key, so the split is the same on every
    run and partitioning, and train and test never overlap.
    """
    return df.withColumn(
        "split",
        F.when(randomness.split_bucket(key, seed) < train_percent, F.lit("train")).otherwise(F.lit("test")),
    )


def union_classes(tables: list[DataFrame]) -> DataFrame:
    """Append per-class tables by column name, keeping every row (UNION ALL)."""
    if not tables:
        raise ValueError("no tables to append")
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def split_counts(sets: DataFrame) -> DataFrame:
    """Rows per split: split, n_rows."""
    return sets.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
