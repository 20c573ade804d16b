"""Jobs over the raw edge-list files: integer ids (``id_lines``) and
tab-separated titles (``title_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.operators import graph as G
from linkrank.operators import ranks as R
from linkrank.operators.indexing import with_global_index
from linkrank.operators.repair import repair_dead_ends
from linkrank.plans.graphs import (
    id_lines,
    int_classified,
    int_edge_rows,
    int_graph,
    title_classified,
    title_edge_rows,
    title_graph,
)
from linkrank.plans.pagerank import RankRun, pagerank, rank_together
from linkrank.plans.prepared import prepare_graph
from linkrank.session import new_run_dir, stored
from linkrank.sources.edge_lines import classify_whitespace_lines, line_profile, malformed_lines
from linkrank.sources.text_files import write_edges

REPAIR_SEED = 42
EDGE_ROW_COLUMNS = ["file_name", "line_no", "src", "dst"]


def _load_with_quarantine(classified: DataFrame, source: str, out_dir: str) -> DataFrame:
    classified = classified.cache()
    malformed_lines(classified, source).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    classified.where(F.col("kind") == "edge").select(*EDGE_ROW_COLUMNS).write.mode(
        "errorifexists"
    ).parquet(f"{out_dir}/edges")
    classified.groupBy("kind").count().write.mode("errorifexists").parquet(f"{out_dir}/line_counts")
    classified.unpersist()
    return classified.sparkSession.read.parquet(f"{out_dir}/edges")


def load_text_edges(spark: SparkSession, folder: str) -> DataFrame:
    """White-space separated lines as string id pairs, spellings kept."""
    out_dir = new_run_dir(spark, "text-edges")
    return _load_with_quarantine(
        classify_whitespace_lines(id_lines(spark, folder), "string"), "id_lines", out_dir
    )


def load_int_edges(spark: SparkSession, folder: str) -> DataFrame:
    """White-space separated lines as 64-bit integer edges; bad lines quarantined."""
    return _load_with_quarantine(int_classified(spark, folder), "id_lines", new_run_dir(spark, "int-edges"))


def load_tab_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Tab-separated title lines as string edges; bad lines quarantined."""
    return _load_with_quarantine(
        title_classified(spark, folder), "title_lines", new_run_dir(spark, "tab-edges")
    )


def malformed_edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of both raw edge tables that is not an edge, comment or blank."""
    return malformed_lines(int_classified(spark, folder), "id_lines").unionByName(
        malformed_lines(title_classified(spark, folder), "title_lines")
    )


def edge_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw file: blank, comment, malformed, edge, extra and repeated lines."""
    return line_profile(int_classified(spark, folder), "id_lines").unionByName(
        line_profile(title_classified(spark, folder), "title_lines")
    )


def id_spelling_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Integer ids written in more than one way (``0006`` and ``6``)."""
    edges = int_classified(spark, folder).where(F.col("kind") == "edge")
    ends = edges.select(
        "file_name",
        "line_no",
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.col("src_text").alias("text")),
                F.struct(F.col("dst").alias("id"), F.col("dst_text").alias("text")),
            )
        ).alias("e"),
    ).select("file_name", "line_no", "e.id", "e.text")
    per_id = ends.groupBy("id").agg(
        F.sort_array(F.collect_set("text")).alias("spellings"),
        F.count_distinct("file_name", "line_no").alias("lines"),
    )
    return per_id.where(F.size("spellings") >= 2)


def int_out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return G.out_degrees(int_graph(spark, folder))


def int_graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    return G.graph_summary(int_graph(spark, folder))


def int_symmetrize(spark: SparkSession, folder: str) -> DataFrame:
    return G.symmetrize(int_graph(spark, folder))


def first_appearance(edge_rows: DataFrame) -> DataFrame:
    """``(id, _first)``: where each id appears first, as ``(file_name, line_no, side)``.

    Lines are ordered by file name then line number, and within a line the
    source comes before the target.
    """
    ends = edge_rows.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(0).alias("side")),
                F.struct(F.col("dst").alias("id"), F.lit(1).alias("side")),
            )
        ).alias("e"),
        "file_name",
        "line_no",
    ).select("e.id", "file_name", "line_no", "e.side")
    return ends.groupBy("id").agg(F.min(F.struct("file_name", "line_no", "side")).alias("_first"))


def first_appearance_index(edge_rows: DataFrame) -> DataFrame:
    """``(id, idx)``: dense numbers in order of first appearance."""
    indexed = with_global_index(
        first_appearance(edge_rows),
        [F.col("_first.file_name"), F.col("_first.line_no"), F.col("_first.side")],
        "idx",
    )
    return indexed.select("id", "idx")


def int_index_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return first_appearance_index(int_edge_rows(spark, folder))


def title_index_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return first_appearance_index(title_edge_rows(spark, folder))


def rank_int(spark: SparkSession, folder: str, **options):
    """PageRank over integer edge rows, repeats counted as weight."""
    return pagerank(int_graph(spark, folder), **options)


def int_rank_converged(spark: SparkSession, folder: str) -> DataFrame:
    """Converged integer-graph ranks; malformed lines and the run summary are written."""
    out_dir = new_run_dir(spark, "int-rank")
    malformed_lines(int_classified(spark, folder), "id_lines").write.mode("errorifexists").parquet(
        f"{out_dir}/malformed"
    )
    result = rank_int(spark, folder)
    spark.createDataFrame(
        [(result.iterations, result.converged)], "updates int, converged boolean"
    ).write.mode("errorifexists").parquet(f"{out_dir}/summary")
    return result.ranks


def int_rank_trace(spark: SparkSession, folder: str) -> DataFrame:
    return rank_int(spark, folder).trace.select("iteration", "l1", "retained")


def int_teleport_update(spark: SparkSession, folder: str) -> DataFrame:
    """One lossy update from uniform ranks, composed from the step operators."""
    edges = stored(int_graph(spark, folder))
    return R.teleport(stored(R.inflow(edges, R.uniform_ranks(edges))), 0.85)


def int_rank_leakage(spark: SparkSession, folder: str) -> DataFrame:
    edges = stored(int_graph(spark, folder))
    return R.rank_leakage(R.inflow(edges, R.uniform_ranks(edges)), 0.85)


def compare_weighted_vs_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Converged ranks with repeated edges as weight against repeats collapsed."""
    graph = prepare_graph(int_graph(spark, folder))
    weighted, collapsed = rank_together(graph, [RankRun(), RankRun(distinct=True)])
    graph.release()
    return R.compare_ranks(weighted.ranks, collapsed.ranks).select(
        "id",
        F.col("rank_a").alias("rank_repeated"),
        F.col("rank_b").alias("rank_distinct"),
        "abs_diff",
    )


def int_preview_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Converged ranks of the first ten vertices in order of first appearance."""
    # A top ten of each partition, then of those: nothing sorts or numbers all vertices.
    first = first_appearance(int_edge_rows(spark, folder)).orderBy("_first").limit(10)
    place = F.row_number().over(Window.orderBy("_first")) - 1
    ranks = rank_int(spark, folder).ranks
    return first.select("id", place.cast("bigint").alias("idx")).join(ranks, "id").select("idx", "id", "rank")


def title_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    return G.adjacency(title_graph(spark, folder))


def repair_title_graph(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Repaired title edges ``(src, dst, added)``, also written as text lines."""
    repaired = repair_dead_ends(title_graph(spark, folder), REPAIR_SEED)
    repaired.write.mode("errorifexists").parquet(f"{out_dir}/edges")
    table = spark.read.parquet(f"{out_dir}/edges")
    write_edges(table.select("src", "dst"), f"{out_dir}/lines")
    return table


def title_dead_end_repair(spark: SparkSession, folder: str) -> DataFrame:
    return repair_title_graph(spark, folder, new_run_dir(spark, "title-repair"))


def title_repair_then_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Ten lossy updates on the repaired title graph (ranks sum to one)."""
    repaired = repair_title_graph(spark, folder, new_run_dir(spark, "title-repair"))
    return pagerank(repaired.select("src", "dst"), iterations=10, dead_ends="drop").ranks


def title_redistribute_update(spark: SparkSession, folder: str) -> DataFrame:
    """One redistributing update from uniform ranks, from the step operators."""
    edges = stored(title_graph(spark, folder))
    return R.redistribute(stored(R.inflow(edges, R.uniform_ranks(edges))), 0.85)


def title_pagerank_converged(spark: SparkSession, folder: str) -> DataFrame:
    return pagerank(title_graph(spark, folder)).ranks


def title_pagerank_declared_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks with a declared vertex count twice the real one."""
    edges = stored(title_graph(spark, folder))
    n = R.vertex_count(edges)
    return pagerank(edges, num_nodes=2 * n).ranks
