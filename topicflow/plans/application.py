"""The news classifier application, end to end.

Builds the balanced sets, tunes and saves the news model, evaluates it on the
held-out news lines and on the labelled posts, then classifies the message
topic. In service the stream runs until stopped (``trigger`` every 2
seconds, ``await_stream=True``); a replay runs to the end of the available
records and returns the published results.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from topicflow.plans import inputs
from topicflow.plans.evaluation_jobs import evaluate_saved_model
from topicflow.plans.models import load_model
from topicflow.plans.training import train_and_evaluate
from topicflow.sources.tables import table_path
from topicflow.streaming import classify, topic
from topicflow.workspace import scratch_path


@dataclass
class StreamSettings:
    """Where the stream comes from and goes to.

    With ``bootstrap_servers`` set the application reads and writes Kafka;
    otherwise it replays the topic-record table and writes a JSON folder.
    """

    bootstrap_servers: str | None = None
    source_topic: str = "tweet"
    result_topic: str = "result"
    quarantine_topic: str = "quarantine"
    trigger: dict = field(default_factory=lambda: dict(topic.DEFAULT_TRIGGER))
    kafka_options: dict = field(default_factory=dict)


def run(
    spark: SparkSession,
    tables: str,
    model_folder: str,
    output: str,
    settings: StreamSettings | None = None,
    await_stream: bool = True,
    train: bool = True,
    corpus_folder: str | None = None,
) -> DataFrame | None:
    """Train, save, evaluate, then classify the topic (see module docstring).

    Without ``train`` the newest model in ``model_folder`` is used as it is.
    With ``corpus_folder`` the model learns from class folders of text files.
    """
    settings = settings or StreamSettings()
    if train:
        train_and_evaluate(spark, tables, model_folder, corpus_folder).show(truncate=False)
        evaluate_saved_model(spark, tables, model_folder)
    model = load_model(spark, model_folder)
    if settings.bootstrap_servers:
        records = topic.read_kafka(
            spark, settings.bootstrap_servers, settings.source_topic, options=settings.kafka_options
        )
        sink = {"kafka_options": {"kafka.bootstrap.servers": settings.bootstrap_servers}}
    else:
        records = topic.read_record_files(spark, topic.stream_glob(table_path(tables, inputs.TWEET_MESSAGES)))
        sink = {"path": f"{output}/topics"}
    query = classify.publish(
        records,
        model,
        f"{output}/_checkpoint",
        result_topic=settings.result_topic,
        quarantine_topic=settings.quarantine_topic,
        trigger=settings.trigger,
        **sink,
    )
    if not await_stream:
        return None
    topic.run_to_end(query)
    if settings.bootstrap_servers:
        return None
    return classify.parse_results(topic.read_published(spark, sink["path"], settings.result_topic))


def replay(spark: SparkSession, tables: str) -> DataFrame:
    """The whole application over a replay of the topic, to the end of its records."""
    settings = StreamSettings(trigger={"availableNow": True})
    return run(
        spark,
        tables,
        inputs.news_model_folder(spark, tables),
        scratch_path(spark, "application"),
        settings,
    )
