"""Jobs over the crawl graph (``crawl_links``).

Each job takes ``(spark, folder)`` where ``folder`` holds the stored tables,
and returns its result as a DataFrame.  Jobs that also publish files write
them to a fresh run folder under the session's checkpoint directory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.operators import graph as G
from linkrank.operators import ranks as R
from linkrank.operators.arrival import flag_late
from linkrank.operators.repair import sample_repair_edges
from linkrank.operators.walks import monte_carlo_ranks
from linkrank.operators.sketches import approx_quantiles, approx_vertex_count, top_in_degree
from linkrank.plans.graphs import crawl_graph, crawl_rows, crawl_skipped
from linkrank.plans.pagerank import RankRun, pagerank, rank_together
from linkrank.plans.prepared import prepare_graph
from linkrank.session import new_run_dir, read_table, stored
from linkrank.sources.text_files import rank_lines, write_edges

REPAIR_SEED = 42


def crawl_distinct_edges(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct directed crawl link, self-loops kept."""
    return G.distinct_edges(crawl_rows(spark, folder))


def crawl_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Every page at either end of a usable crawl link."""
    return G.vertices(crawl_rows(spark, folder))


def crawl_in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """In-degree over distinct links for every page, 0 if nobody links to it."""
    return G.in_degrees(crawl_graph(spark, folder))


def crawl_dead_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that are linked to but never link out."""
    return G.dead_ends(crawl_rows(spark, folder))


def crawl_degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many pages have each out-degree over distinct links."""
    return G.degree_distribution(crawl_graph(spark, folder))


def crawl_graph_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the crawl graph, with the count of skipped rows."""
    skipped = crawl_skipped(spark, folder).count()
    return G.graph_profile(crawl_rows(spark, folder)).withColumn(
        "skipped_rows", F.lit(skipped).cast("bigint")
    )


def crawl_edge_table(links: DataFrame) -> DataFrame:
    """Distinct edges with first and last sighting and observation counts."""
    return (
        links.where(F.col("dst_url").isNotNull() & (F.col("dst_url") != ""))
        .groupBy(F.col("src_url").alias("src"), F.col("dst_url").alias("dst"))
        .agg(
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            F.count(F.lit(1)).alias("observations"),
        )
    )


def load_crawl_edges(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the clean edge table and quarantine rows without a usable target."""
    crawl_skipped(spark, folder).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    crawl_edge_table(read_table(spark, folder, "crawl_links")).write.mode("errorifexists").parquet(
        f"{out_dir}/edges"
    )
    return spark.read.parquet(f"{out_dir}/edges")


def crawl_edges_load(spark: SparkSession, folder: str) -> DataFrame:
    """Clean distinct crawl edge table, written with its quarantine."""
    return load_crawl_edges(spark, folder, new_run_dir(spark, "crawl-edges"))


def export_edge_lines(
    spark: SparkSession, folder: str, out_dir: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Write distinct crawl edges as ``src<TAB>dst`` lines; return the lines.

    Edges with a tab, CR or LF in an id are reported under ``rejected``.
    Writing again with ``mode='append'`` adds part files to the same folder, and all of its
    lines are returned.
    """
    out_dir = out_dir or new_run_dir(spark, "edge-lines")
    edges = crawl_graph(spark, folder)
    rejected = write_edges(edges, f"{out_dir}/lines", mode)
    rejected.write.mode(mode).parquet(f"{out_dir}/rejected")
    return spark.read.text(f"{out_dir}/lines").select(F.col("value").alias("line"))


def crawl_uniform_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return R.uniform_ranks(stored(crawl_graph(spark, folder)))


def crawl_contributions(spark: SparkSession, folder: str) -> DataFrame:
    edges = stored(crawl_graph(spark, folder))
    return R.contributions(edges, R.uniform_ranks(edges))


def crawl_inflow(spark: SparkSession, folder: str) -> DataFrame:
    edges = stored(crawl_graph(spark, folder))
    return R.inflow(edges, R.uniform_ranks(edges))


def rank_crawl(spark: SparkSession, folder: str, **options):
    """PageRank over distinct crawl edges (default: converge to 1e-6)."""
    return pagerank(crawl_rows(spark, folder), distinct=True, **options)


def run_crawl_ranking(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """The production crawl ranking job.

    Writes under ``out_dir``: the quarantined rows, every update's state (so a
    stopped run resumes from its last completed update), the final rank table
    ``ranks`` with degrees, the ``trace`` table and a one-row ``summary`` with
    the update count and converged flag.
    """
    crawl_skipped(spark, folder).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    result = rank_crawl(spark, folder, state_dir=f"{out_dir}/state")
    table = result.vertex_table.select("id", "rank", "out_degree", "in_degree")
    table.write.mode("overwrite").parquet(f"{out_dir}/ranks")
    result.trace.select("iteration", "l1", "retained").write.mode("overwrite").parquet(
        f"{out_dir}/trace"
    )
    spark.createDataFrame(
        [(result.iterations, result.converged)], "updates int, converged boolean"
    ).write.mode("overwrite").parquet(f"{out_dir}/summary")
    return spark.read.parquet(f"{out_dir}/ranks")


def crawl_rank_converged(spark: SparkSession, folder: str) -> DataFrame:
    """Converged crawl ranks with out- and in-degree, via the production job."""
    return run_crawl_ranking(spark, folder, new_run_dir(spark, "crawl-rank"))


def _fixed_rank_lines(spark: SparkSession, folder: str, dead_ends: str) -> DataFrame:
    out_dir = new_run_dir(spark, f"crawl-rank-{dead_ends}")
    skipped = crawl_skipped(spark, folder)
    skipped.write.mode("errorifexists").parquet(f"{out_dir}/skipped")
    count = spark.read.schema(skipped.schema).parquet(f"{out_dir}/skipped").agg(F.count(F.lit(1)).alias("skipped_rows"))
    count.write.mode("errorifexists").parquet(f"{out_dir}/summary")
    result = rank_crawl(spark, folder, iterations=10, dead_ends=dead_ends)
    lines = rank_lines(result.ranks)
    lines.write.mode("errorifexists").parquet(f"{out_dir}/ranks")
    written = spark.read.parquet(f"{out_dir}/ranks")
    written.select("line").write.mode("errorifexists").text(f"{out_dir}/lines")
    return written


def url_rank_fixed_redistribute(spark: SparkSession, folder: str) -> DataFrame:
    """Ten redistributing updates over distinct crawl links, with text lines."""
    return _fixed_rank_lines(spark, folder, "redistribute")


def url_rank_fixed_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Ten lossy updates over distinct crawl links, with text lines."""
    return _fixed_rank_lines(spark, folder, "drop")


def top_ranked(ranks: DataFrame, k: int) -> DataFrame:
    """``(position, id, rank)`` of the ``k`` highest ranks, ties by id.

    ``limit`` after ``orderBy`` plans as a per-partition top-k, so only ``k``
    rows per partition reach the final step that numbers them.
    """
    top = ranks.orderBy(F.col("rank").desc(), F.col("id")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("rank").desc(), F.col("id"))).cast("int").alias("position"),
        "id",
        "rank",
    )


def crawl_top_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred highest-ranked crawl pages after convergence."""
    return top_ranked(rank_crawl(spark, folder).ranks, 100)


def crawl_damping_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Converged ranks for β in 0.5, 0.7, 0.85 and 0.95, with update counts."""
    factors = (0.5, 0.7, 0.85, 0.95)
    graph = prepare_graph(crawl_rows(spark, folder), distinct=True)
    results = rank_together(graph, [RankRun(damping=beta) for beta in factors])
    graph.release()
    parts = [
        result.ranks.select(
            F.lit(beta).alias("damping"), "id", "rank", F.lit(result.iterations).cast("int").alias("updates")
        )
        for beta, result in zip(factors, results)
    ]
    return reduce(DataFrame.unionByName, parts)


def crawl_convergence_trace(spark: SparkSession, folder: str) -> DataFrame:
    """L1 change and retained mass per update of the converging run."""
    return rank_crawl(spark, folder).trace.select("iteration", "l1", "retained")


def crawl_dead_end_mass_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Rank held by dead ends after each update of the converging run."""
    result = rank_crawl(spark, folder)
    return result.trace.select(
        "iteration", "dead_end_mass", F.lit(result.num_dead_ends).cast("bigint").alias("dead_ends")
    )


def crawl_rank_lossy(spark: SparkSession, folder: str) -> DataFrame:
    """Converged lossy ranks, and each rank's share after rescaling to one."""
    result = rank_crawl(spark, folder, dead_ends="drop")
    total = result.ranks.agg(F.sum("rank")).first()[0]
    return result.ranks.select("id", "rank", (F.col("rank") / F.lit(total)).alias("scaled"))


def crawl_repair_edges(spark: SparkSession, folder: str) -> DataFrame:
    """One drawn out-edge per crawl dead end, weighted by distinct out-degree."""
    return sample_repair_edges(crawl_graph(spark, folder), REPAIR_SEED)


def crawl_repair_then_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the crawl graph's dead ends, then rank it with the lossy rule."""
    out_dir = new_run_dir(spark, "crawl-repair")
    edges = crawl_graph(spark, folder)
    repaired = edges.unionByName(sample_repair_edges(edges, REPAIR_SEED))
    repaired.write.mode("errorifexists").parquet(f"{out_dir}/edges")
    result = pagerank(spark.read.parquet(f"{out_dir}/edges"), dead_ends="drop")
    result.ranks.write.mode("errorifexists").parquet(f"{out_dir}/ranks")
    return spark.read.parquet(f"{out_dir}/ranks")


def crawl_approx_vertex_count(spark: SparkSession, folder: str) -> DataFrame:
    return approx_vertex_count(crawl_rows(spark, folder))


def crawl_rank_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 0.5, 0.9, 0.99 and 0.999 quantiles of converged ranks."""
    return approx_quantiles(rank_crawl(spark, folder).ranks, "rank", [0.5, 0.9, 0.99, 0.999])


def crawl_top_in_degree(spark: SparkSession, folder: str) -> DataFrame:
    return top_in_degree(crawl_rows(spark, folder), 20)


LATE_DELAY_SECONDS = 3600
MONTE_CARLO_WALKS = 16


def crawl_monte_carlo_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl ranks estimated from 16 random surfer walks per page."""
    return monte_carlo_ranks(crawl_graph(spark, folder), walks=MONTE_CARLO_WALKS)


def late_link_report(links: DataFrame, delay_seconds: int = LATE_DELAY_SECONDS) -> DataFrame:
    """Per UTC hour of ``seen_at``: rows, late rows and the largest lateness.

    A row is late when, in arrival order, its ``seen_at`` is more than
    ``delay_seconds`` behind the latest ``seen_at`` seen before it: a stream
    with that watermark would have dropped it from event-time state.
    """
    flagged = flag_late(links, "seen_at", delay_seconds)
    return flagged.groupBy(F.window("seen_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("links"),
        F.count_if("late").alias("late_links"),
        F.max("lateness_seconds").alias("max_lateness_seconds"),
    )


def late_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Flag links later than a one-hour watermark; write them and report per hour."""
    out_dir = new_run_dir(spark, "late-links")
    links = read_table(spark, folder, "crawl_links")
    flag_late(links, "seen_at", LATE_DELAY_SECONDS).where("late").write.mode("errorifexists").parquet(
        f"{out_dir}/late_rows"
    )
    return late_link_report(links)
