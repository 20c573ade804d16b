"""Approximate answers with bounded error, from Spark's built-in sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import distinct_edges, endpoint_rows


def approx_vertex_count(edges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row ``vertices``: HyperLogLog++ estimate of distinct ids.

    ``rsd`` is the relative standard deviation; 0.01 keeps the error well
    inside 5% while every task holds only a fixed-size sketch.
    """
    return endpoint_rows(edges).agg(
        F.approx_count_distinct("id", rsd).cast("bigint").alias("vertices")
    )


def approx_quantiles(
    values: DataFrame, column: str, probabilities: list[float], accuracy: int = 10000
) -> DataFrame:
    """``(q, <column>)`` rows from one ``percentile_approx`` pass.

    The returned value's position is within ``N / accuracy`` of the exact one.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return values.agg(
        F.percentile_approx(column, probs, accuracy).alias("_v")
    ).select(
        F.explode(F.arrays_zip(probs.alias("q"), F.col("_v").alias("v"))).alias("_z")
    ).select(F.col("_z.q").alias("q"), F.col("_z.v").alias(column))


def top_in_degree(edges: DataFrame, k: int = 20) -> DataFrame:
    """``(id, in_degree)`` of the ``k`` most linked-to targets (distinct edges).

    In-degrees come from a partially aggregated count, and the top ``k`` from
    a per-partition top-k merged on the driver side (``TakeOrderedAndProject``),
    never a full sort.  Ties at the cut are broken by id.
    """
    return (
        distinct_edges(edges)
        .groupBy(F.col("dst").alias("id"))
        .agg(F.count(F.lit(1)).alias("in_degree"))
        .orderBy(F.col("in_degree").desc(), F.col("id"))
        .limit(k)
    )
