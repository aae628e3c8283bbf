"""Word pairs that stand together more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_COUNT = 5
#: The likelihood ratio that chance exceeds once in a thousand times.
MIN_G2 = 10.83


def word_pairs(tokens: Column) -> Column:
    """All pairs of neighbours of a token array, as (first_word, second_word)."""
    seconds = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    pairs = F.arrays_zip(F.slice(tokens, 1, F.size(seconds)).alias("first_word"), seconds.alias("second_word"))
    return pairs.cast("array<struct<first_word:string,second_word:string>>")


def _cell(observed: Column, row: Column, column: Column, total: Column) -> Column:
    """What one cell of the two-by-two table adds to the likelihood ratio."""
    return F.when(observed > 0, observed * F.ln(observed * total / (row * column))).otherwise(0.0)


def phrases(tokens: DataFrame, min_count: int = MIN_COUNT, min_g2: float = MIN_G2) -> DataFrame:
    """Pairs of neighbouring words that occur at least ``min_count`` times, more
    often than expected, and with a likelihood ratio g2 of ``min_g2`` or more.

    ``tokens`` has a column of that name. One shuffle counts the pairs; all else works on those counts.
    """
    pairs = tokens.select(F.inline(word_pairs(F.col("tokens")))).groupBy("first_word", "second_word").agg(F.count("*").alias("n"))
    first = pairs.groupBy("first_word").agg(F.sum("n").cast("double").alias("a"))
    second = pairs.groupBy("second_word").agg(F.sum("n").cast("double").alias("b"))
    total = F.lit(float(first.agg(F.sum("a")).first()[0] or 0))
    frequent = pairs.where(F.col("n") >= min_count).join(first, "first_word").join(second, "second_word")
    n, a, b = F.col("n").cast("double"), F.col("a"), F.col("b")
    g2 = 2 * (
        _cell(n, a, b, total)
        + _cell(a - n, a, total - b, total)
        + _cell(b - n, total - a, b, total)
        + _cell(total - a - b + n, total - a, total - b, total)
    )
    found = frequent.select("first_word", "second_word", "n", (a * b / total).alias("expected"), g2.alias("g2"))
    return found.where((F.col("n") > F.col("expected")) & (F.col("g2") >= min_g2))


def with_phrases(rows: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """``rows`` with each of the ``chosen`` pairs that ``tokens`` holds appended to them as one more token."""
    held = rows.select(key, F.inline(word_pairs(F.col("tokens")))).join(chosen, ["first_word", "second_word"])
    held = held.groupBy(key).agg(F.collect_list(F.concat_ws(" ", "first_word", "second_word")).alias("_phrases"))
    joined = rows.join(held, key, "left")
    return joined.withColumn("tokens", F.concat("tokens", F.coalesce("_phrases", F.array().cast("array<string>")))).drop("_phrases")
