"""Jobs that watch the classified messages over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicflow.functions import messages
from topicflow.functions.text import non_null_text, tokenize_words
from topicflow.functions.times import utc_day
from topicflow.operators.bursts import bursts
from topicflow.operators.drift import word_drift
from topicflow.plans import inputs
from topicflow.sources.tables import read_table


def _scorable(spark: SparkSession, tables: str) -> DataFrame:
    found = messages.filter_scorable(messages.decode(read_table(spark, tables, inputs.TWEET_MESSAGES)))
    # The optimizer may tokenize before it filters, and a tokenizer takes no nulls.
    return found.withColumn("sentence", non_null_text("sentence"))


def topic_bursts(spark: SparkSession, tables: str, width: str = "1 hour", entry_cost: float = 1.0) -> DataFrame:
    """Time windows in which a predicted class takes an unusually large share of the messages."""
    return bursts(inputs.corpus_model(spark, tables).transform(_scorable(spark, tables)), width, entry_cost)


def message_drift(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """How far each day's messages are from the news corpus, and the ``k`` words that cause it most."""
    corpus = tokenize_words(inputs.labelled_corpus(spark, tables))
    daily = tokenize_words(_scorable(spark, tables)).select(utc_day("kafka_ts").alias("day"), "tokens")
    return word_drift(corpus, daily, k)
