"""Lateness of rows against an event-time watermark, in arrival order.

A table's arrival order is its file order: files by path, rows by their index
within the file.  A row is *late* when its event time is more than ``delay``
behind the latest event time among the rows that arrived before it, i.e.
behind the watermark a stream would hold when the row arrives.

The running maximum is computed without a global sort: each file split is
one window partition (rows already in order), and the maxima of all earlier
splits come from a table with one row per split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_arrival(df: DataFrame) -> DataFrame:
    """Add ``_file``, ``_block`` and ``_row`` (file, split start, row index)."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.row_index").alias("_row"),
    )


def flag_late(df: DataFrame, event_time: str, delay_seconds: int) -> DataFrame:
    """Rows with ``watermark`` (latest earlier event time minus the delay),
    ``late`` and ``lateness_seconds`` (how far behind the watermark).

    ``df`` must come straight from a file scan, as arrival order is read from
    the scan's metadata.
    """
    rows = with_arrival(df)
    splits = rows.groupBy("_file", "_block").agg(F.max(event_time).alias("_split_max"))
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file split: small, so this window's single task is cheap.
    prefix = splits.select(
        "_file", "_block", F.max("_split_max").over(earlier).alias("_before_split")
    )
    within = Window.partitionBy("_file", "_block").orderBy("_row").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seen = rows.withColumn("_before_row", F.max(event_time).over(within)).join(
        F.broadcast(prefix), ["_file", "_block"]
    )
    latest = F.greatest(F.col("_before_split"), F.col("_before_row"))
    watermark = latest - F.make_dt_interval(secs=F.lit(delay_seconds))
    lateness = F.unix_micros(watermark.cast("timestamp")) - F.unix_micros(F.col(event_time))
    return seen.select(
        *[c for c in df.columns],
        "_file",
        "_row",
        watermark.cast("timestamp").alias("watermark"),
        F.coalesce(F.col(event_time) < watermark, F.lit(False)).alias("late"),
        F.when(F.col(event_time) < watermark, lateness / 1e6).alias("lateness_seconds"),
    )
