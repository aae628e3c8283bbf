"""What is counted in each micro-batch of classified records, and how results
follow from the merged counts: classes, classes per time window, hashtags, and
different sentences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicflow.functions.times import DAY, HOUR, utc_day, utc_start

DEFAULT_WIDTH = "1 hour"
#: A hashtag: any letters, decimal digits and underscores after a number sign.
TAG_PATTERN = r"#[\p{L}\p{Nd}_]+"
#: Each sketch has 2^14 registers, for a standard error of 0.8%.
SKETCH_SIZE = 14


def windowed_class_counts(
    records: DataFrame, width: str = DEFAULT_WIDTH, time_col: str = "kafka_ts", by: str = "prediction"
) -> DataFrame:
    """Records per predicted class (or value of ``by``) per tumbling window of ``width`` (epoch aligned)."""
    counts = records.groupBy(F.window(time_col, width).alias("w"), by).agg(F.count("*").alias("n"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), by, "n")


def class_counts(accepted: DataFrame) -> DataFrame:
    """Records per predicted class."""
    return accepted.groupBy("prediction").agg(F.count("*").alias("n"))


def tag_counts(accepted: DataFrame) -> DataFrame:
    """Records that hold a hashtag, per day, predicted class and tag in lower case."""
    tags = F.array_distinct(F.transform(F.regexp_extract_all("sentence", F.lit(TAG_PATTERN), F.lit(0)), F.lower))
    found = accepted.select(utc_day("kafka_ts").alias("day"), "prediction", F.explode(tags).alias("tag"))
    return found.groupBy("day", "prediction", "tag").agg(F.count("*").alias("n"))


def top_tags(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most used tags per day and predicted class; ties in the order of their characters."""
    order = Window.partitionBy("day", "prediction").orderBy(F.desc("n"), "tag")
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("day", "prediction", "rank", "tag", "n")


def sentence_sketches(accepted: DataFrame) -> DataFrame:
    """Records per hour and predicted class, with a sketch of their sentences."""
    hours = accepted.groupBy(utc_start("kafka_ts", HOUR).alias("hour"), "prediction")
    return hours.agg(F.count("*").alias("n"), F.hll_sketch_agg("sentence", SKETCH_SIZE).alias("sentences"))


def merge_sketches(sketches: DataFrame) -> DataFrame:
    merged = sketches.groupBy("hour", "prediction")
    return merged.agg(F.sum("n").alias("n"), F.hll_union_agg("sentences").alias("sentences"))


def distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Records and estimated different sentences per hour and per day. A sentence
    that comes back in several hours of a day counts once in that day."""
    hour = F.struct(F.lit("hour").alias("period"), F.col("hour").alias("period_start"))
    day = F.struct(F.lit("day").alias("period"), utc_start("hour", DAY).alias("period_start"))
    periods = sketches.select(F.inline(F.array(hour, day)), "prediction", "n", "sentences")
    found = periods.groupBy("period", "period_start", "prediction").agg(
        F.sum("n").alias("n"), F.hll_sketch_estimate(F.hll_union_agg("sentences")).alias("n_distinct")
    )
    return found.select("period", "period_start", "prediction", "n", "n_distinct")
