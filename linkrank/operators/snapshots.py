"""Published rank snapshots ``(snapshot_id, url, rank, computed_at)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _valid_rank():
    return F.col("rank").isNotNull() & ~F.isnan("rank")


def clean_snapshots(snapshots: DataFrame) -> DataFrame:
    """One valid row per ``(snapshot_id, url)``.

    Null and NaN ranks are dropped; of the rest, the row with the latest
    ``computed_at`` wins, then the largest rank.
    """
    return (
        snapshots.where(_valid_rank())
        .groupBy("snapshot_id", "url")
        .agg(F.max(F.struct("computed_at", "rank")).alias("_w"))
        .select("snapshot_id", "url", F.col("_w.rank").alias("rank"), F.col("_w.computed_at").alias("computed_at"))
    )


def snapshot_ranks(snapshots: DataFrame, snapshot_id: int) -> DataFrame:
    """``(id, rank)`` of one cleaned snapshot."""
    return (
        clean_snapshots(snapshots.where(F.col("snapshot_id") == snapshot_id))
        .select(F.col("url").alias("id"), "rank")
    )


def snapshot_profile(snapshots: DataFrame) -> DataFrame:
    """Validation report per snapshot.

    rows, urls, bad_ranks (null or NaN), republished_urls (more than one row),
    and over the cleaned snapshot: rank_sum, min_rank, max_rank.
    """
    per_url = snapshots.groupBy("snapshot_id", "url").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(~_valid_rank()).alias("_bad"),
        F.max(F.when(_valid_rank(), F.struct("computed_at", "rank"))).alias("_w"),
    )
    return per_url.groupBy("snapshot_id").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("urls"),
        F.sum("_bad").cast("bigint").alias("bad_ranks"),
        F.count_if(F.col("_rows") > 1).alias("republished_urls"),
        F.sum("_w.rank").alias("rank_sum"),
        F.min("_w.rank").alias("min_rank"),
        F.max("_w.rank").alias("max_rank"),
    )


def publish_snapshot(ranks: DataFrame, table_path: str, snapshot_id: int, published_at=None) -> None:
    """Write ``ranks(id, rank)`` as snapshot ``snapshot_id`` of a table
    partitioned by ``snapshot_id``.

    Only that snapshot's partition is replaced (dynamic partition overwrite),
    so other snapshots stay as they are and a rerun leaves one copy.
    """
    stamp = F.lit(published_at).cast("timestamp") if published_at is not None else F.current_timestamp()
    (
        ranks.select(
            F.col("id").alias("url"),
            "rank",
            stamp.alias("computed_at"),
            F.lit(snapshot_id).cast("bigint").alias("snapshot_id"),
        )
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_id")
        .parquet(table_path)
    )
