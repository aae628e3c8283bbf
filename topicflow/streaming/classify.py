"""Classify message records, batch or stream, with one shared plan.

Each record yields exactly one output row: scorable records go to the result
topic as ``{"prediction", "id", "original"}`` JSON, the rest go to the
quarantine topic with the reason. One pass over the source feeds both, and
every decision is per record. Scoring is a map-only ``transform`` of a fitted
text model, so there is no shuffle between source and sink.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.classification import OneVsRestModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from topicflow.functions import messages
from topicflow.functions.text import non_null_text
from topicflow.streaming import topic
from topicflow.workspace import latest_version_path, version_number

RESULT_TOPIC = "result"
QUARANTINE_TOPIC = "quarantine"


def score_records(
    records: DataFrame, model: PipelineModel, schema: T.StructType = messages.MESSAGE_SCHEMA
) -> DataFrame:
    """Decode and score every record; adds id, sentence, original, reason, prediction.

    Records that cannot be scored keep a null prediction and a reason.
    """
    decoded = messages.decode(records, "value", schema)
    decoded = decoded.withColumn("reason", messages.reject_reason("value", "sentence"))
    to_score = decoded.withColumnRenamed("sentence", "_sentence").withColumn("sentence", non_null_text("_sentence"))
    scored = model.transform(to_score)
    return scored.select(
        *records.columns,
        "id",
        F.col("_sentence").alias("sentence"),
        "original",
        "reason",
        F.when(F.col("reason").isNull(), F.col("prediction")).alias("prediction"),
    )


def accepted(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("reason").isNull())


def route(scored: DataFrame, result_topic: str = RESULT_TOPIC, quarantine_topic: str = QUARANTINE_TOPIC) -> DataFrame:
    """(topic, key, value) rows: results keyless to ``result_topic``, rejects to quarantine."""
    ok = F.col("reason").isNull()
    return scored.select(
        F.when(ok, F.lit(result_topic)).otherwise(F.lit(quarantine_topic)).alias("topic"),
        F.lit(None).cast("string").alias("key"),
        F.when(ok, messages.encode_result()).otherwise(messages.encode_reject("reason")).alias("value"),
    )


def scores_only_tables(model: PipelineModel) -> bool:
    """Whether the model has a one-vs-rest stage, which can't transform a stream."""
    return any(isinstance(stage, OneVsRestModel) for stage in model.stages)


def publish(
    records: DataFrame,
    model: PipelineModel,
    checkpoint: str,
    path: str | None = None,
    result_topic: str = RESULT_TOPIC,
    quarantine_topic: str = QUARANTINE_TOPIC,
    trigger: Mapping[str, object] | None = None,
    kafka_options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start classifying a stream of records: to Kafka if ``kafka_options`` are
    given, else to a JSON folder at ``path``.

    One-vs-rest models can't transform a stream, so they score each micro-batch
    as a table. A batch that fails midway is then published anew: a folder
    is read without the failed attempt, but Kafka may get some results twice.
    """

    def routed(rows: DataFrame) -> DataFrame:
        return route(score_records(rows, model), result_topic, quarantine_topic)

    def write(batch: DataFrame, folder: str) -> None:
        if kafka_options:
            routed(batch).write.format("kafka").options(**kafka_options).save()
        else:
            routed(batch).write.partitionBy("topic").json(folder)

    if scores_only_tables(model):
        return topic.write_batches(records, write, checkpoint, path or "", trigger)
    fmt = "kafka" if kafka_options else "json"
    return topic.start_sink(routed(records), checkpoint, fmt, path, trigger, kafka_options)


def classify_with_newest(
    records: DataFrame, model_folder: str, checkpoint: str, path: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Start a stream that classifies each micro-batch with the newest model saved in ``model_folder`` by then.

    A new model is taken up between two batches, without a restart. Only
    finished models are recorded in the folder, so no other is ever loaded. Results
    go to ``path``, with the number of the model's version; :func:`read_by_version` reads
    them. A batch that runs again after a failure is classified anew as a whole, so its
    rows always come from one model.
    """
    spark = records.sparkSession
    loaded: dict[str, tuple[PipelineModel, int]] = {}

    def write(batch: DataFrame, folder: str) -> None:
        newest = latest_version_path(spark, model_folder)
        if newest not in loaded:
            loaded.clear()
            loaded[newest] = PipelineModel.load(newest), version_number(spark, model_folder, newest)
        model, number = loaded[newest]
        scored = accepted(score_records(batch, model)).withColumn("model_version", F.lit(number))
        scored.select("kafka_partition", "kafka_offset", "id", "model_version", "prediction").write.parquet(folder)

    return topic.write_batches(records, write, checkpoint, path, trigger)


def read_by_version(spark: SparkSession, path: str) -> DataFrame:
    """The results of :func:`classify_with_newest` so far, with the number of each row's micro-batch."""
    rows = topic.last_attempts(spark.read.parquet(path).withColumn("batch", F.col("batch_id").cast("bigint")))
    return rows.select("kafka_partition", "kafka_offset", "id", "batch", "model_version", "prediction")


def parse_results(published: DataFrame) -> DataFrame:
    """Turn published result JSON back into (id, original, prediction)."""
    parsed = F.from_json(F.col("value"), messages.RESULT_SCHEMA)
    return published.select(parsed.alias("r")).select("r.id", "r.original", "r.prediction")


def parse_rejects(published: DataFrame) -> DataFrame:
    parsed = F.from_json(F.col("value"), messages.REJECT_SCHEMA)
    return published.select(parsed.alias("r")).select("r.*")
