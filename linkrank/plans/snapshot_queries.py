"""Jobs over published rank snapshots and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import changes as C
from linkrank.operators import ranks as R
from linkrank.operators import snapshots as S
from linkrank.plans.crawl_queries import rank_crawl
from linkrank.plans.graphs import crawl_graph
from linkrank.plans.pagerank import pagerank
from linkrank.session import new_run_dir, read_table

LATEST_SNAPSHOT = 3
PREVIOUS_SNAPSHOT = 2
NEW_SNAPSHOT = 4
# A stop rule of δ ≤ 1e-7 bounds the L1 error of a redistributing run by
# δ·β/(1 − β) ≈ 5.7e-7 at β = 0.85, inside a 1e-6 error budget.
REFRESH_TOLERANCE = 1e-7


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rank_snapshots")


def rank_snapshot_clean(spark: SparkSession, folder: str) -> DataFrame:
    return S.clean_snapshots(snapshots(spark, folder))


def rank_snapshot_profile(spark: SparkSession, folder: str) -> DataFrame:
    return S.snapshot_profile(snapshots(spark, folder))


def snapshot_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Per url: cleaned snapshot 2 (a) against snapshot 3 (b)."""
    snaps = snapshots(spark, folder)
    return R.compare_ranks(
        S.snapshot_ranks(snaps, PREVIOUS_SNAPSHOT), S.snapshot_ranks(snaps, LATEST_SNAPSHOT)
    )


def snapshot_distance(spark: SparkSession, folder: str) -> DataFrame:
    """L1 distance between cleaned snapshots 2 and 3."""
    snaps = snapshots(spark, folder)
    return R.rank_distance(
        S.snapshot_ranks(snaps, PREVIOUS_SNAPSHOT), S.snapshot_ranks(snaps, LATEST_SNAPSHOT)
    )


def snapshot_rank_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Current converged crawl ranks against the latest published snapshot."""
    current = rank_crawl(spark, folder).ranks
    published = S.snapshot_ranks(snapshots(spark, folder), LATEST_SNAPSHOT)
    return R.compare_ranks(current, published).select(
        "id",
        F.col("rank_a").alias("rank_current"),
        F.col("rank_b").alias("rank_snapshot"),
        "abs_diff",
    )


def publish_current_ranks(spark: SparkSession, folder: str, table_path: str) -> DataFrame:
    """Publish converged crawl ranks as snapshot 4 of the table at ``table_path``.

    The table is partitioned by ``snapshot_id``; only snapshot 4 is replaced,
    so publishing twice leaves one copy and earlier snapshots are untouched.
    """
    ranks = rank_crawl(spark, folder).ranks
    S.publish_snapshot(ranks, table_path, NEW_SNAPSHOT)
    return spark.read.parquet(table_path).where(F.col("snapshot_id") == NEW_SNAPSHOT).select(
        F.col("snapshot_id").cast("bigint"), "url", "rank", "computed_at"
    )


def publish_rank_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the published snapshots to a new table, then publish snapshot 4."""
    table = f"{new_run_dir(spark, 'snapshots')}/rank_snapshots"
    snapshots(spark, folder).write.partitionBy("snapshot_id").parquet(table)
    return publish_current_ranks(spark, folder, table)


def latest_edge_state(spark: SparkSession, folder: str) -> DataFrame:
    return C.latest_edge_state(read_table(spark, folder, "link_changes"))


def merged_graph(spark: SparkSession, folder: str) -> DataFrame:
    return C.merge_changes(crawl_graph(spark, folder), read_table(spark, folder, "link_changes"))


def merge_link_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Crawled edges with the change feed applied; invalid changes quarantined."""
    out_dir = new_run_dir(spark, "merged-edges")
    C.invalid_changes(read_table(spark, folder, "link_changes")).write.mode("errorifexists").parquet(
        f"{out_dir}/quarantine"
    )
    merged_graph(spark, folder).write.mode("errorifexists").parquet(f"{out_dir}/edges")
    return spark.read.parquet(f"{out_dir}/edges")


def incremental_rank_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Re-rank the changed graph, starting from the latest published ranks."""
    out_dir = new_run_dir(spark, "rank-refresh")
    edges = merged_graph(spark, folder)
    start = S.snapshot_ranks(snapshots(spark, folder), LATEST_SNAPSHOT)
    result = pagerank(edges, initial_ranks=start, tolerance=REFRESH_TOLERANCE)
    result.ranks.write.mode("errorifexists").parquet(f"{out_dir}/ranks")
    return spark.read.parquet(f"{out_dir}/ranks")
