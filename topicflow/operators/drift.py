"""How far the words of each day's messages are from those of a corpus.

The distance is the Jensen-Shannon divergence of the two word distributions: 0
if they are equal, 1 if they share no word. Each word adds its own part, which
tells what causes the distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicflow.workspace import materialize


def _part(share: Column, other: Column) -> Column:
    return F.when(share > 0, share * F.log2(2 * share / (share + other)) / 2).otherwise(0.0)


def word_drift(corpus: DataFrame, messages: DataFrame, k: int) -> DataFrame:
    """For each day the ``k`` words that add most to the divergence.

    ``corpus`` has tokens, ``messages`` day and tokens. Words are counted before anything is joined, so what
    follows grows with the vocabulary and the days only.
    """
    daily = messages.select("day", F.explode("tokens").alias("word")).groupBy("day", "word").agg(F.count("*").alias("n"))
    daily = materialize(daily)
    days = daily.groupBy("day").agg(F.sum("n").alias("day_total"))
    of_day = daily.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("by_day"))
    words = corpus.select(F.explode("tokens").alias("word")).groupBy("word").agg(F.count("*").alias("corpus_n"))
    words = materialize(words.join(of_day, "word", "full"))
    corpus_total = words.agg(F.sum("corpus_n")).first()[0] or 1
    # Every word meets every day: one that a day lacks adds to its distance too.
    all_days = [F.struct(F.lit(r["day"]).alias("day"), F.lit(r["day_total"]).cast("bigint").alias("day_total")) for r in days.collect()]
    if not all_days:
        all_days = [F.struct(F.lit(None).cast("date").alias("day"), F.lit(None).cast("bigint").alias("day_total"))]
    grid = words.select("word", "corpus_n", "by_day", F.inline(F.array(*all_days))).where("day IS NOT NULL")
    shares = grid.select(
        "day",
        "word",
        (F.coalesce("corpus_n", F.lit(0)) / corpus_total).alias("corpus_share"),
        (F.coalesce(F.try_element_at("by_day", F.col("day")), F.lit(0)) / F.col("day_total")).alias("message_share"),
    )
    a, b = F.col("corpus_share"), F.col("message_share")
    parts = shares.withColumn("part", _part(a, b) + _part(b, a))
    divergence = parts.groupBy("day").agg(F.sum("part").alias("divergence"))
    order = Window.partitionBy("day").orderBy(F.desc("part"), "word")
    top = parts.where("part > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    found = top.join(F.broadcast(divergence), "day")
    return found.select("day", "rank", "word", "corpus_share", "message_share", "part", "divergence")
