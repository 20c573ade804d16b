"""Hub and authority scores: good hubs link to good authorities."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.graph import distinct_edges, vertices
from linkrank.plans.graphs import int_graph
from linkrank.plans.rank_store import RunStore
from linkrank.session import new_run_dir


@dataclass
class HubScores:
    """``scores`` is ``(id, authority, hub)``; each column sums to one."""

    scores: DataFrame
    updates: int
    converged: bool


def hub_scores(edges: DataFrame, tolerance: float = 1e-6, max_updates: int = 200) -> HubScores:
    """Score every vertex of the distinct ``edges(src, dst)`` as an authority and as a hub.

    Both scores start equal for all vertices.  An update gives each vertex the hub scores of
    its sources as its authority, then the authorities of its targets as its hub score, each
    scaled to sum to one.  It ends after the first update that changes the scores by
    ``tolerance`` or less in all.  Scaling is left to the next reading of a table, so an update
    needs no pass of its own for the sums.
    """
    spark = edges.sparkSession
    pairs = distinct_edges(edges).persist(StorageLevel.MEMORY_AND_DISK)
    nodes = vertices(pairs)
    store, n = RunStore(spark), nodes.count()
    scores = nodes.select("id", F.lit(1.0 / max(n, 1)).alias("authority"), F.lit(1.0 / max(n, 1)).alias("hub"))
    updates, change = 0, 1.0
    while n and updates < max_updates and change > tolerance:
        sent = pairs.join(scores.select(F.col("id").alias("src"), "hub"), "src")
        authority = sent.groupBy(F.col("dst").alias("id")).agg(F.sum("hub").alias("a"))
        back = pairs.join(authority.select(F.col("id").alias("dst"), "a"), "dst")
        hub = back.groupBy(F.col("src").alias("id")).agg(F.sum("a").alias("h"))
        none = F.lit(0.0)
        after = scores.join(authority, "id", "left").join(hub, "id", "left").select(
            "id", F.coalesce("a", none).alias("a"), F.coalesce("h", none).alias("h"), "authority", "hub"
        )
        sums = Observation()
        table = store.save(after.observe(sums, F.sum("a").alias("a"), F.sum("h").alias("h")))
        a, h = F.col("a") / sums.get["a"], F.col("h") / sums.get["h"]
        change = table.agg(F.sum(F.abs(a - F.col("authority")) + F.abs(h - F.col("hub")))).first()[0]
        scores, updates = table.select("id", a.alias("authority"), h.alias("hub")), updates + 1
        store.commit([], updates == max_updates or change <= tolerance)
    pairs.unpersist()
    return HubScores(scores, updates, change <= tolerance or not n)


def hub_authority_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Hub and authority scores of the integer graph; the update count is written beside them."""
    out, result = new_run_dir(spark, "hub-scores"), hub_scores(int_graph(spark, folder))
    summary = spark.createDataFrame([(result.updates, result.converged)], "updates int, converged boolean")
    summary.write.parquet(f"{out}/summary")
    return result.scores
