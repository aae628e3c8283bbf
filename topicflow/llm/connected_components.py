"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.shared_tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node its component's smallest node: (node, component).

    ``links`` has two columns of node ids, in any direction and order; links of
    a node with itself or null don't count. Each round hangs the larger
    neighbours of every node under its smallest neighbour, then does the same
    with its smaller neighbours (the star algorithm of Kiveris et al., 2014), until
    all nodes hang under the smallest one directly. The number of rounds grows
    with the logarithm of the longest chain.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("under")).where(F.col(a) != F.col(b))
    pairs, before = written(pairs.distinct(), "links"), None
    while True:
        both = pairs.union(pairs.select("under", "node"))
        tops = both.groupBy("node").agg(F.least(F.min("under"), F.col("node")).alias("top"))
        larger = both.where("under > node").join(tops, "node").select(F.col("under").alias("node"), "top")
        large = larger.where("node != top").distinct().withColumnRenamed("top", "under")
        lowest = large.groupBy("node").agg(F.min("under").alias("top"))
        moved = large.join(lowest, "node").select(F.col("under").alias("node"), "top").union(lowest.select("node", "top"))
        pairs = written(moved.where("node != top").distinct().withColumnRenamed("top", "under"), "links")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "under").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select("node", F.col("under").alias("component"))
        before = state
