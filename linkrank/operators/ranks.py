"""Single-step operators on rank tables ``(id, rank)``.

Together they spell out one PageRank update, step by step::

    uniform_ranks → contributions → inflow → teleport | redistribute

:func:`linkrank.pagerank` fuses these steps into one job per update; the
separate operators are for inspecting a step or building variants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import vertex_degrees, vertices


def vertex_count(edges: DataFrame) -> int:
    """Number of distinct ids at either end of an edge (one action)."""
    return vertices(edges).count()


def uniform_ranks(edges: DataFrame, num_nodes: int | None = None) -> DataFrame:
    """``1/N`` for every vertex, dead ends included."""
    n = num_nodes if num_nodes is not None else vertex_count(edges)
    if n == 0:
        return vertices(edges).withColumn("rank", F.lit(0.0))
    return vertices(edges).withColumn("rank", F.lit(1.0 / n))


def contributions(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(src, dst, contribution)``: each source's rank split evenly over its
    edge rows.  Dead ends send nothing.

    The per-source share is computed on the vertex side (one row per vertex)
    and then joined to the edge rows; adaptive execution splits the partition
    of a source with very many edges across several tasks.
    """
    share = (
        vertex_degrees(edges)
        .where(F.col("out_degree") > 0)
        .join(ranks.select("id", "rank"), "id")
        .select(F.col("id").alias("_u"), (F.col("rank") / F.col("out_degree")).alias("_x"))
    )
    return edges.join(share, F.col("src") == F.col("_u")).select(
        "src", "dst", F.col("_x").alias("contribution")
    )


def inflow(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(id, inflow)``: the sum of contributions into each vertex, 0 if none."""
    sums = (
        contributions(edges, ranks)
        .groupBy(F.col("dst").alias("_v"))
        .agg(F.sum("contribution").alias("_in"))
    )
    return (
        vertices(edges)
        .join(sums, F.col("id") == F.col("_v"), "left")
        .select("id", F.coalesce(F.col("_in"), F.lit(0.0)).alias("inflow"))
    )


def teleport(inflow_table: DataFrame, damping: float = 0.85, num_nodes: int | None = None) -> DataFrame:
    """The lossy update ``β · inflow + (1 − β) / N``; dead-end mass is lost."""
    n = num_nodes if num_nodes is not None else inflow_table.count()
    return inflow_table.select(
        "id",
        (F.lit(damping) * F.col("inflow") + F.lit((1.0 - damping) / n)).alias("rank"),
    )


def rank_leakage(inflow_table: DataFrame, damping: float = 0.85) -> DataFrame:
    """One row: ``retained = β · Σ inflow`` and ``leaked = 1 − retained``.

    The leak covers the damping share as well as the mass held by dead ends.
    """
    return inflow_table.agg(
        (F.lit(damping) * F.coalesce(F.sum("inflow"), F.lit(0.0))).alias("retained")
    ).select("retained", (F.lit(1.0) - F.col("retained")).alias("leaked"))


def redistribute(
    inflow_table: DataFrame, damping: float = 0.85, num_nodes: int | None = None
) -> DataFrame:
    """The update ``β · inflow + (1 − S) / N``, so total mass returns to one."""
    stats = inflow_table.agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("inflow"), F.lit(0.0)).alias("s")
    ).first()
    n = num_nodes if num_nodes is not None else stats["n"]
    leaked = 1.0 - damping * stats["s"]
    return inflow_table.select(
        "id", (F.lit(damping) * F.col("inflow") + F.lit(leaked / n)).alias("rank")
    )


def compare_ranks(a: DataFrame, b: DataFrame) -> DataFrame:
    """``(id, rank_a, rank_b, abs_diff)`` over ids in either table.

    A missing rank is null in its column and counts as 0 in ``abs_diff``.
    """
    left = a.select("id", F.col("rank").alias("rank_a"))
    right = b.select("id", F.col("rank").alias("rank_b"))
    return left.join(right, "id", "full").select(
        "id",
        "rank_a",
        "rank_b",
        F.abs(F.coalesce("rank_a", F.lit(0.0)) - F.coalesce("rank_b", F.lit(0.0))).alias("abs_diff"),
    )


def rank_distance(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row ``l1``: Σ |a − b| over ids in either, missing ranks as 0."""
    return compare_ranks(a, b).agg(F.coalesce(F.sum("abs_diff"), F.lit(0.0)).alias("l1"))
