"""Message topic sources and sinks for Structured Streaming.

In production the topic is Kafka: ``read_kafka`` subscribes to a topic and
``start_sink(..., fmt="kafka")`` publishes rows whose ``topic`` column names
the destination (results and quarantine go out in one pass). For batch
replays and tests, a table of topic records (``kafka_partition,
kafka_offset, kafka_ts, msg_key, value``) can be read as a file stream, and a
JSON folder sink (partitioned by topic, exactly-once through its commit log)
stands in for the output topics.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from topicflow.workspace import new_version

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
    ]
)

DEFAULT_TRIGGER = {"processingTime": "2 seconds"}
#: Files that one micro-batch of a replay takes, and records that one of Kafka takes, at most.
BATCH_BYTES = 4 << 30
BATCH_RECORDS = 20_000_000


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = "tweet",
    starting_offsets: str = "latest",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topic``; records as (kafka_partition, kafka_offset, kafka_ts, msg_key, value).

    Needs the ``spark-sql-kafka-0-10`` connector on the classpath. A first
    start reads from ``starting_offsets``; a restart resumes from the query's
    checkpoint. ``minPartitions`` in ``options`` splits a hot topic partition
    over several tasks.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("maxOffsetsPerTrigger", BATCH_RECORDS)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def read_record_files(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read Parquet files of topic records as a stream (a replay of the topic).

    ``path`` may be a folder or a glob; files are taken in order of arrival. A
    micro-batch takes about ``batch_bytes`` of them, one file at least, or
    ``max_files_per_trigger`` files if that is given.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(path)
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)


def stream_glob(table_file: str) -> str:
    """A glob that matches exactly one file, so the file source can stream it."""
    head, last = table_file.rstrip("/").rsplit("/", 1)
    return f"{head}/{last[:-1]}[{last[-1]}]"


def start_sink(
    rows: DataFrame,
    checkpoint: str,
    fmt: str = "json",
    path: str | None = None,
    trigger: Mapping[str, object] | None = None,
    options: Mapping[str, str] | None = None,
    partition_by: str | None = "topic",
    query_name: str | None = None,
) -> StreamingQuery:
    """Start publishing ``rows`` (topic, key, value).

    ``fmt="kafka"`` sends each row to the topic named in its ``topic``
    column (pass ``kafka.bootstrap.servers`` in ``options``); file formats
    write under ``path``, one subfolder per topic. Progress is checkpointed,
    so a restart resumes where the last committed batch ended.
    """
    writer = rows.writeStream.format(fmt).option("checkpointLocation", checkpoint).outputMode("append")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if fmt != "kafka":
        if path is None:
            raise ValueError("a file sink needs a path")
        writer = writer.option("path", path)
        if partition_by:
            writer = writer.partitionBy(partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**dict(trigger or DEFAULT_TRIGGER))
    return writer.start()


def read_published(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Rows published to a JSON folder (key, value, topic), each batch once."""
    df = spark.read.schema(PUBLISHED_SCHEMA).json(path)
    if "attempt" in df.columns:
        df = last_attempts(df)
    return df.where(F.col("topic") == topic) if topic else df


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and raise its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def write_batches(
    rows: DataFrame, write: Callable[[DataFrame, str], None], checkpoint: str, path: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Start a stream that hands each micro-batch and a new folder to ``write``.

    A batch that runs again after a failure gets another folder below its
    number; :func:`last_attempts` reads only the newest.
    """

    def write_one(batch: DataFrame, batch_id: int) -> None:
        write(batch, f"{path}/batch_id={batch_id}/attempt={new_version()}")

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_one)
    return writer.trigger(**dict(trigger or DEFAULT_TRIGGER)).start()


def last_attempts(batches: DataFrame) -> DataFrame:
    """The rows of the newest attempt at each batch."""
    newest = batches.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return batches.join(newest, ["batch_id", "attempt"]).drop("batch_id", "attempt")
