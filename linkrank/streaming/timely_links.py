"""Streams of links that forget what can no longer matter.

A row is timely if it is received within ``TIMELY`` of its own time; others are set aside.
Since rows come in the order of their receipt, no timely row is older than the newest
receipt minus that span.  Spark drops its state by that bound.  A clock that runs ahead of
the receipt must not move the bound, so the bound follows the earlier of the two times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.changes import is_valid_change, normalized_op
from linkrank.plans.graphs import usable_link
from linkrank.session import new_run_dir, table_path
from linkrank.streaming.sinks import SmallestRowTable, run_available
from linkrank.streaming.sources import read_table_stream

TIMELY = "48 hours"
#: Spark also drops rows that are exactly as old as the bound, so it is set a little later.
STATE_DELAY = "172801 seconds"
SHORT_LIFE = "24 hours"


def _is_timely(time: str) -> Column:
    return F.col("received_at") <= F.col(time) + F.expr(f"INTERVAL {TIMELY}")


def _set_aside(rows: DataFrame, reason: Column, out_dir: str, name: str) -> None:
    """Write the rows for which ``reason`` is not null."""
    query = (
        rows.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/set-aside-{name}")
        .option("checkpointLocation", f"{out_dir}/checkpoint-set-aside-{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _arrivals(arrivals: DataFrame, out_dir: str) -> DataFrame:
    """Timely links with a target; the other rows are written with a reason."""
    has_target = F.coalesce(usable_link(), F.lit(False))
    _set_aside(arrivals, F.when(~has_target, "no target").when(~_is_timely("seen_at"), "late"), out_dir, "links")
    return arrivals.where(has_target & _is_timely("seen_at"))


def unique_links(arrivals: DataFrame, out_dir: str, compact: bool = True) -> DataFrame:
    """``(src, dst, seen_at, arrival_id, received_at)``: each link with its first delivery.

    ``arrivals`` streams deliveries ``(arrival_id, received_at, src_url, dst_url, seen_at)`` in
    order.  Links with equal ends and ``seen_at`` are one.  A rerun with the same ``out_dir``
    goes on after the last finished batch.
    """
    bound = F.least("seen_at", "received_at").alias("bound")
    links = _arrivals(arrivals, out_dir).select(
        F.col("src_url").alias("src"), F.col("dst_url").alias("dst"), "seen_at", "received_at", "arrival_id", bound
    )
    first = F.min(F.struct("received_at", "arrival_id")).alias("first")
    seen = links.withWatermark("bound", STATE_DELAY).groupBy("src", "dst", "seen_at", "bound").agg(first)
    schema = "src string, dst string, seen_at timestamp, received_at timestamp, arrival_id long"
    table = SmallestRowTable(arrivals.sparkSession, f"{out_dir}/links", ["src", "dst", "seen_at"], schema)
    run_available(seen.select("src", "dst", "seen_at", "first.*"), f"{out_dir}/checkpoint", table.write_batch)
    if compact:
        table.compact()
    return table.current().select("src", "dst", "seen_at", "arrival_id", "received_at")


def short_lived_links(arrivals: DataFrame, changes: DataFrame, out_dir: str) -> DataFrame:
    """``(src, dst, appeared_at, removed_at)``: links that went within a day of appearing.

    A link appears when a crawler saw it or a change added it, and goes with the first later
    removal.  ``changes`` streams the change feed in order of receipt.  Either stream may run
    ahead: state stays until both have passed it.  Times may lie up to a day after their receipt.
    """
    reason = F.when(~F.coalesce(is_valid_change(), F.lit(False)), "no change").when(~_is_timely("changed_at"), "late")
    _set_aside(changes, reason, out_dir, "changes")
    valid = changes.where(is_valid_change() & _is_timely("changed_at"))

    def events(rows: DataFrame, time: str, prefix: str) -> DataFrame:
        bound = F.least(time, "received_at").alias(f"{prefix}_bound")
        ends = [F.col("src_url").alias(f"{prefix}_src"), F.col("dst_url").alias(f"{prefix}_dst")]
        return rows.select(*ends, F.col(time).alias(f"{prefix}_at"), bound).withWatermark(f"{prefix}_bound", STATE_DELAY)

    operation = normalized_op(F.col("op"))
    appeared = events(_arrivals(arrivals, out_dir), "seen_at", "appeared").union(
        events(valid.where(operation == "add"), "changed_at", "appeared")
    )
    removed = events(valid.where(operation == "remove"), "changed_at", "removed")
    soon = f"""
        appeared_src = removed_src AND appeared_dst = removed_dst
        AND removed_at > appeared_at AND removed_at <= appeared_at + INTERVAL {SHORT_LIFE}
        AND removed_bound >= appeared_bound - INTERVAL {SHORT_LIFE}
        AND removed_bound <= appeared_bound + INTERVAL {TIMELY}
    """
    found = appeared.join(removed, F.expr(soon)).select(
        F.col("appeared_src").alias("src"), F.col("appeared_dst").alias("dst"), "appeared_at", "removed_at"
    )
    schema = "src string, dst string, appeared_at timestamp, removed_at timestamp"
    table = SmallestRowTable(arrivals.sparkSession, f"{out_dir}/links", ["src", "dst", "appeared_at"], schema)
    run_available(found, f"{out_dir}/checkpoint", table.write_batch, mode="append")
    table.compact()
    return table.current()


def unique_arrivals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Links that the crawlers deliver, each once, from the log as a stream."""
    return unique_links(read_table_stream(spark, table_path(folder, "link_arrivals")), new_run_dir(spark, "arrivals"))


def short_lived_links_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Links that were removed within a day of appearing, from the log and the change feed as streams."""
    arrivals, changes = (read_table_stream(spark, table_path(folder, name)) for name in ("link_arrivals", "link_changes"))
    return short_lived_links(arrivals, changes, new_run_dir(spark, "short-lived"))
