"""Streaming jobs over the message topic.

Each job reads the topic-record table of ``tables`` as a stream (a replay of
the topic), runs to the end of the available data with an ``availableNow``
trigger, and returns the final result read back from its sink. In service
the same plans run on ``read_kafka`` with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions import messages
from topicflow.plans import inputs
from topicflow.sources.tables import table_path
from topicflow.streaming import classify, running_sums, topic, trends
from topicflow.workspace import scratch_path

AVAILABLE_NOW = {"availableNow": True}


def record_stream(spark: SparkSession, tables: str) -> DataFrame:
    return topic.read_record_files(spark, topic.stream_glob(table_path(tables, inputs.TWEET_MESSAGES)))


def stream_source(spark: SparkSession, tables: str) -> DataFrame:
    """Every record of the topic, once: kafka_partition, kafka_offset, value."""
    out = scratch_path(spark, "stream-source")
    records = record_stream(spark, tables).select("kafka_partition", "kafka_offset", "value")
    query = (
        records.writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .option("path", f"{out}/data")
        .trigger(availableNow=True)
        .start()
    )
    topic.run_to_end(query)
    return spark.read.parquet(f"{out}/data")


def classify_to_sink(
    spark: SparkSession, records: DataFrame, model: PipelineModel, out: str, trigger=None
) -> None:
    """Score a record stream and publish results and rejects under ``out``."""
    topic.run_to_end(
        classify.publish(records, model, f"{out}/_checkpoint", f"{out}/topics", trigger=trigger or AVAILABLE_NOW)
    )


def _classified(spark: SparkSession, tables: str, model: PipelineModel) -> DataFrame:
    out = scratch_path(spark, "stream-classify")
    classify_to_sink(spark, record_stream(spark, tables), model, out)
    return classify.parse_results(topic.read_published(spark, f"{out}/topics", classify.RESULT_TOPIC))


def stream_classify(spark: SparkSession, tables: str) -> DataFrame:
    """Results of the tuned news model over the topic: id, original, prediction."""
    return _classified(spark, tables, inputs.news_model(spark, tables))


def stream_classify_saved_model(spark: SparkSession, tables: str) -> DataFrame:
    """The same stream, scored by the model loaded from the saved folder only."""
    from topicflow.plans.models import load_model

    inputs.news_model(spark, tables)  # make sure a saved model exists
    model = load_model(spark, inputs.news_model_folder(spark, tables))
    return _classified(spark, tables, model)


def run_counts(
    spark: SparkSession,
    accepted: DataFrame,
    count: Callable[[DataFrame], DataFrame],
    out: str,
    trigger=None,
    merge: running_sums.Merge = running_sums.sum_counts,
    **options: int,
) -> DataFrame:
    """Count a stream batch by batch under ``out``; returns the sums so far."""
    query = running_sums.aggregate_batches(
        accepted, count, f"{out}/_checkpoint", f"{out}/counts", trigger or AVAILABLE_NOW, merge, **options
    )
    topic.run_to_end(query)
    return running_sums.read_sums(spark, f"{out}/counts", merge)


def _accepted_stream(spark: SparkSession, tables: str, model: PipelineModel | None = None) -> DataFrame:
    """Records that can be classified, by ``model`` or else by the tuned news model."""
    model = model or inputs.news_model(spark, tables)
    return classify.accepted(classify.score_records(record_stream(spark, tables), model))


def topic_trend(spark: SparkSession, tables: str, width: str = trends.DEFAULT_WIDTH) -> DataFrame:
    """Accepted records per predicted class per time window of the record time."""
    out = scratch_path(spark, "topic-trend")
    counts = run_counts(spark, _accepted_stream(spark, tables), lambda b: trends.windowed_class_counts(b, width), out)
    return counts.select("window_start", "window_end", "prediction", "n")


def stream_rejects_by_reason(spark: SparkSession, tables: str, width: str = trends.DEFAULT_WIDTH) -> DataFrame:
    """Records that can't be classified, per reason and time window of the record time."""
    rejected = messages.rejects(messages.decode(record_stream(spark, tables)))
    out = scratch_path(spark, "reject-trend")
    counts = run_counts(spark, rejected, lambda b: trends.windowed_class_counts(b, width, by="reason"), out)
    return counts.select("window_start", "window_end", "reason", "n")


def stream_class_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Running totals of accepted records per predicted class."""
    out = scratch_path(spark, "class-counts")
    return run_counts(spark, _accepted_stream(spark, tables), trends.class_counts, out).select("prediction", "n")


def trending_tags(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` hashtags that most records of each predicted class hold, day by day."""
    accepted = _accepted_stream(spark, tables, inputs.corpus_model(spark, tables))
    counts = run_counts(spark, accepted, trends.tag_counts, scratch_path(spark, "trending-tags"), files=8)
    return trends.top_tags(counts, k)


def distinct_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Records and different sentences per predicted class, hour by hour and day by day."""
    accepted = _accepted_stream(spark, tables, inputs.corpus_model(spark, tables))
    out = scratch_path(spark, "distinct-messages")
    return trends.distinct_by_period(run_counts(spark, accepted, trends.sentence_sketches, out, merge=trends.merge_sketches))


def classify_lines(spark: SparkSession, path: str, model: PipelineModel, out: str, trigger=None) -> DataFrame:
    """Score a stream of text files, one sentence per line; returns the results."""
    lines = spark.readStream.option("lineSep", "\n").text(path).select(F.col("value").alias("sentence"))
    if classify.scores_only_tables(model):

        def write(batch: DataFrame, folder: str) -> None:
            model.transform(batch).select("sentence", "prediction").write.parquet(folder)

        topic.run_to_end(topic.write_batches(lines, write, f"{out}/_checkpoint", f"{out}/data", trigger or AVAILABLE_NOW))
        return topic.last_attempts(spark.read.parquet(f"{out}/data"))
    scored = model.transform(lines).select("sentence", "prediction")
    query = (
        scored.writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .option("path", f"{out}/data")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    topic.run_to_end(query)
    return spark.read.parquet(f"{out}/data")
