"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.tables import settle


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``); ``root`` is its component's smallest node.

    Large-star and small-star steps take turns: every node tells its neighbours
    the smallest node it knows.  The number of links never grows, and the number
    of rounds grows with the logarithm of the nodes.
    """
    links = settle(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        down = large.where("a <> b").distinct()
        least = down.groupBy("a").agg(F.min("b").alias("root"))
        small = down.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = settle(small.union(least.select("a", F.col("root").alias("b"))).where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("bigint"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
