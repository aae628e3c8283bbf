"""Sums over a stream that is never finished, kept as a table of small size.

Each micro-batch is aggregated by itself and stored under its number. A result
is the merge of all of them, so late records count where they belong, no state
has to be held or dropped, and a batch that runs again after a failure
replaces its own part. Once in a while the stream merges what it has stored into totals;
from then on only these and the batches after them are read. That keeps
reading cheap after years of short batches, also where the keys are open-ended.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicflow.streaming.topic import DEFAULT_TRIGGER
from topicflow.workspace import new_version

#: Batches between two merges: about 17 minutes at a batch every two seconds.
MERGE_EVERY = 500

Merge = Callable[[DataFrame], DataFrame]


def sum_counts(counts: DataFrame) -> DataFrame:
    """The sum of ``n`` for each combination of the other columns."""
    return counts.groupBy(*(name for name in counts.columns if name != "n")).agg(F.sum("n").alias("n"))


def aggregate_batches(
    rows: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    path: str,
    trigger: Mapping[str, object] | None = None,
    merge: Merge = sum_counts,
    merge_every: int = MERGE_EVERY,
    files: int = 1,
) -> StreamingQuery:
    """Start a stream that stores ``aggregate`` of each micro-batch of ``rows`` below ``path``.

    ``merge`` turns stored rows into fewer rows of the same columns. A restart must
    keep ``merge_every``. ``files`` is the number of files, and so of last tasks, per batch.
    """
    spark = rows.sparkSession
    nothing = spark.createDataFrame([], aggregate(spark.createDataFrame([], rows.schema)).schema)

    def open_segment(segment: int, totals: DataFrame, attempt: str) -> None:
        nothing.write.mode("ignore").parquet(f"{path}/batches/segment={segment}/batch_id=-1/attempt=none")
        totals.write.mode("ignore").parquet(f"{path}/totals/segment={segment}/attempt={attempt}")

    open_segment(0, nothing, "none")

    def store(batch: DataFrame, batch_id: int) -> None:
        segment, position = divmod(batch_id, merge_every)
        if segment and not position:
            open_segment(segment, merge(_stored(spark, path, segment - 1)), new_version())
        folder = f"{path}/batches/segment={segment}/batch_id={batch_id}/attempt={new_version()}"
        aggregate(batch).coalesce(files).write.parquet(folder)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    return writer.trigger(**dict(trigger or DEFAULT_TRIGGER)).start()


def _newest(rows: DataFrame, *of: str) -> DataFrame:
    """Rows of the newest attempt for each value of ``of``, without these columns."""
    newest = rows.groupBy(*of).agg(F.max("attempt").alias("attempt"))
    return rows.join(F.broadcast(newest), [*of, "attempt"]).drop(*of, "attempt")


def _stored(spark: SparkSession, path: str, segment: int) -> DataFrame:
    """Totals of all segments before ``segment``, and its batches."""
    totals = _newest(spark.read.parquet(f"{path}/totals/segment={segment}").withColumn("segment", F.lit(segment)), "segment")
    return totals.unionByName(_newest(spark.read.parquet(f"{path}/batches/segment={segment}"), "batch_id"))


def read_sums(spark: SparkSession, path: str, merge: Merge = sum_counts) -> DataFrame:
    """The merged result of all batches stored below ``path`` so far."""
    segment = spark.read.parquet(f"{path}/totals").agg(F.max("segment")).first()[0]
    if segment is None:  # totals without rows have no partition values to read
        segment = 0
    return merge(_stored(spark, path, segment))
