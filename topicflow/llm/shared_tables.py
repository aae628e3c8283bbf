"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from topicflow.workspace import scratch_path


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    The files lie in a fresh folder below ``spark.checkpoint.dir``, so a lost
    executor costs no more than its running tasks, and the sizes of the result
    are known to the optimizer.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
