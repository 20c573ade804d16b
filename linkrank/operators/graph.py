"""Graph preparation and profiling operators over an edge table ``(src, dst)``.

Ids may be any orderable type (strings or longs) and are kept as they are.
Repeated rows are parallel edges unless :func:`distinct_edges` removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_edges(edges: DataFrame) -> DataFrame:
    """One row per distinct directed pair; self-loops stay."""
    return edges.select("src", "dst").dropDuplicates(["src", "dst"])


def endpoint_rows(edges: DataFrame) -> DataFrame:
    """Each edge as two rows ``(id, is_src)``: its source and its target."""
    return edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(True).alias("is_src")),
                F.struct(F.col("dst").alias("id"), F.lit(False).alias("is_src")),
            )
        ).alias("e")
    ).select("e.id", "e.is_src")


def vertices(edges: DataFrame) -> DataFrame:
    """Distinct ids at either end of an edge."""
    return endpoint_rows(edges).select("id").distinct()


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """``(id, out_degree, in_degree)`` for every vertex, counting edge rows.

    One aggregate over both ends of every edge; partial aggregation keeps a
    vertex with very many links from loading a single task.
    """
    return endpoint_rows(edges).groupBy("id").agg(
        F.count_if(F.col("is_src")).alias("out_degree"),
        F.count_if(~F.col("is_src")).alias("in_degree"),
    )


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(id, out_degree)``: out-edge rows per vertex, 0 for dead ends."""
    return vertex_degrees(edges).select("id", "out_degree")


def in_degrees(edges: DataFrame) -> DataFrame:
    """``(id, in_degree)``: in-edge rows per vertex, 0 when nobody links to it."""
    return vertex_degrees(edges).select("id", "in_degree")


def dead_ends(edges: DataFrame) -> DataFrame:
    """Ids that are a target but never a source."""
    return (
        endpoint_rows(edges)
        .groupBy("id")
        .agg(F.max(F.col("is_src").cast("int")).alias("_out"))
        .where(F.col("_out") == 0)
        .select("id")
    )


def adjacency(edges: DataFrame) -> DataFrame:
    """``(id, neighbors)``: targets of each vertex's edge rows, repeats kept,
    sorted; an empty list for dead ends.

    This builds one array per vertex, so a vertex with huge out-degree makes a
    huge row; it is an export format, never used inside the ranking loop.
    """
    lists = edges.groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("neighbors"))
    return (
        vertices(edges)
        .join(lists, F.col("id") == F.col("src"), "left")
        .select(
            "id",
            F.coalesce(F.col("neighbors"), F.array().cast(lists.schema["neighbors"].dataType)).alias(
                "neighbors"
            ),
        )
    )


def symmetrize(edges: DataFrame) -> DataFrame:
    """Every edge row and its reverse; repeats are not removed."""
    return edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")),
                F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
            )
        ).alias("e")
    ).select("e.src", "e.dst")


def graph_summary(edges: DataFrame) -> DataFrame:
    """One row: num_vertices, num_edges (rows), num_dead_ends, max_id."""
    deg = vertex_degrees(edges)
    return deg.agg(
        F.count(F.lit(1)).alias("num_vertices"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).cast("bigint").alias("num_edges"),
        F.count_if(F.col("out_degree") == 0).alias("num_dead_ends"),
        F.max("id").alias("max_id"),
    )


def graph_profile(edges: DataFrame) -> DataFrame:
    """One row for planning ranking runs.

    num_vertices, num_edge_rows, num_distinct_edges, num_dead_ends,
    num_no_inlinks, num_self_loops (distinct), max_out_degree and
    max_in_degree (over distinct edges).  Edge counts are carried on the
    source vertex, so a single aggregate per vertex feeds one global row.
    """
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("rows"))
    ends = pairs.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("src").alias("id"),
                    F.lit(True).alias("is_src"),
                    F.col("rows").alias("rows"),
                    (F.col("src") == F.col("dst")).alias("loop"),
                ),
                F.struct(
                    F.col("dst").alias("id"),
                    F.lit(False).alias("is_src"),
                    F.lit(0).cast("bigint").alias("rows"),
                    F.lit(False).alias("loop"),
                ),
            )
        ).alias("e")
    ).select("e.*")
    per_vertex = ends.groupBy("id").agg(
        F.count_if(F.col("is_src")).alias("out_degree"),
        F.count_if(~F.col("is_src")).alias("in_degree"),
        F.sum("rows").alias("rows_out"),
        F.count_if(F.col("loop")).alias("loops"),
    )
    return per_vertex.agg(
        F.count(F.lit(1)).alias("num_vertices"),
        F.coalesce(F.sum("rows_out"), F.lit(0)).cast("bigint").alias("num_edge_rows"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).cast("bigint").alias("num_distinct_edges"),
        F.count_if(F.col("out_degree") == 0).alias("num_dead_ends"),
        F.count_if(F.col("in_degree") == 0).alias("num_no_inlinks"),
        F.coalesce(F.sum("loops"), F.lit(0)).cast("bigint").alias("num_self_loops"),
        F.coalesce(F.max("out_degree"), F.lit(0)).cast("bigint").alias("max_out_degree"),
        F.coalesce(F.max("in_degree"), F.lit(0)).cast("bigint").alias("max_in_degree"),
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """``(out_degree, vertices)``: how many vertices have each out-degree."""
    return (
        out_degrees(edges)
        .groupBy("out_degree")
        .agg(F.count(F.lit(1)).alias("vertices"))
    )
