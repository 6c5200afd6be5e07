"""Connected components of a graph that is stored as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.operators.materialize import stage


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is linked with, for all but each component's smallest.

    ``links`` has columns ``a`` and ``b`` in any order.  Rounds of two steps
    turn every component into a star: first each node ties its larger
    neighbours to the smallest node it knows, then its smaller ones.  The
    number of rounds grows with the logarithm of the largest distance.  Rows of
    one node are only ever aggregated or joined, never gathered, and each
    round is written to shared storage.
    """
    star = stage(_pairs(links, "a", "b"), "links")
    while not _settled(star):
        both = star.unionByName(star.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        near = both.join(least.withColumn("least", F.least("least", "node")), F.col("high") == F.col("node")).where("low > high")
        large = stage(_pairs(near, "low", "least"), "links")
        least = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        near = large.join(least, F.col("high") == F.col("node"))
        star = stage(_pairs(near.select("low", "least").union(least), "low", "least"), "links")
    return star.select(F.col("high").alias("id"), F.col("low").alias("component"))


def _pairs(links: DataFrame, a: str, b: str) -> DataFrame:
    return links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high <> low").distinct()


def _settled(star: DataFrame) -> bool:
    """Whether each node has one link, and no node with a link is another's smallest."""
    nodes = star.select(F.col("high").alias("node"), F.lit(1).alias("up")).unionByName(
        star.select(F.col("low").alias("node"), F.lit(0).alias("up")).distinct()
    )
    return nodes.groupBy("node").agg(F.count("*").alias("n"), F.max("up").alias("up")).where("n > 1 and up = 1").isEmpty()
