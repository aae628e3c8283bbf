"""Shared folders for intermediate tables, checkpoints and versioned outputs.

Intermediate results and streaming checkpoints live under the folder that the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a cluster).
The library never deletes a folder it was given: outputs that "replace" an
earlier one (a saved model, an export) are written as a new version next to
the old ones, and readers pick the newest version from an append-only log.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_LOG = "_versions"


def work_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting; the library does not invent one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_version() -> str:
    """A sortable, unique version name: UTC time, then a random suffix."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint folder, unique to this call."""
    return f"{work_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def record_version(spark: SparkSession, folder: str, version: str, path: str) -> None:
    """Append one row to the folder's version log (never rewrites it)."""
    log = spark.createDataFrame([(version, path)], "version STRING, path STRING")
    log.coalesce(1).write.mode("append").parquet(f"{folder.rstrip('/')}/{VERSION_LOG}")


def latest_version_path(spark: SparkSession, folder: str) -> str:
    """Path of the newest version recorded in ``folder``."""
    log = spark.read.parquet(f"{folder.rstrip('/')}/{VERSION_LOG}")
    newest = log.orderBy(F.col("version").desc()).limit(1).collect()
    if not newest:
        raise FileNotFoundError(f"no version recorded under {folder}")
    return newest[0]["path"]


def version_number(spark: SparkSession, folder: str, version_path: str) -> int:
    """How many versions ``folder`` had when that at ``version_path`` was recorded, itself included."""
    log = spark.read.parquet(f"{folder.rstrip('/')}/{VERSION_LOG}")
    newest = log.where(F.col("path") == version_path).agg(F.max("version")).first()[0]
    return log.where(F.col("version") <= newest).count()


def has_version(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` holds at least one recorded version."""
    try:
        latest_version_path(spark, folder)
    except FileNotFoundError:
        return False
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def write_versioned(df: DataFrame, folder: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of ``folder`` and return its path.

    Readers that use :func:`read_latest` see only the newest version, so a new
    write replaces the earlier one without deleting anything.
    """
    version = new_version()
    path = f"{folder.rstrip('/')}/version={version}"
    df.write.format(fmt).mode("errorifexists").save(path)
    record_version(df.sparkSession, folder, version, path)
    return path


def read_latest(spark: SparkSession, folder: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read the newest version written by :func:`write_versioned`."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(latest_version_path(spark, folder))


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small, reused result with a reliable checkpoint.

    The data is written to the shared checkpoint folder, so a lost executor
    does not force the whole upstream plan to run again.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


#: Rows that one task of a fit gets, if the learner has no reason for another size.
FIT_ROWS = 10_000


def ordered_partitions(df: DataFrame, key: str, rows_per_partition: int = FIT_ROWS) -> DataFrame:
    """A bounded training table in partitions that depend on its rows alone.

    Learners draw their samples by partition and row order, so the same rows
    give the same model however they arrive; each fit runs in one task per
    ``rows_per_partition`` rows. The row count is one cheap action on an
    already written table.
    """
    parts = max(1, -(-df.count() // rows_per_partition))
    return df.repartition(parts, key).sortWithinPartitions(key)


def table_state(spark: SparkSession, *paths: str) -> str:
    """A short code of the tables' files: it changes when a table is replaced."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    row = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return str(files.agg(F.sum(row)).first()[0] or 0)
