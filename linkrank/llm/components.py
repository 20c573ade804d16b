"""Connected components of an undirected graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import work_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)`` that has a smaller one in reach.

    ``component`` is the smallest node in reach; a component's smallest node itself has no
    row.  Each round links all neighbours of a node to the smallest among them, first the
    larger neighbours and then the smaller ones, so the number of edges never grows and the
    number of rounds stays near the logarithm of the longest path.  Rounds are checkpointed.
    """
    work_root(edges.sparkSession)
    high, low = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    links = edges.where("a <> b").select(high, low).distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == seen:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = small.union(least).distinct().checkpoint()
