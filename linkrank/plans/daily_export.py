"""Append each day's new edges to a folder of text lines that loads back as an edge table."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.plans.graphs import usable_link
from linkrank.session import move_path, new_run_dir, path_exists, read_table
from linkrank.sources.text_files import loads_back

DAY_MICROS = 86_400_000_000


def first_days(links: DataFrame) -> DataFrame:
    """``(src, dst, day)``: each distinct crawl edge with the UTC date on which it was first seen."""
    day = F.date_from_unix_date(F.expr(f"cast(floor(unix_micros(min(seen_at)) / {DAY_MICROS}) as int)"))
    edges = links.where(usable_link()).groupBy(F.col("src_url").alias("src"), F.col("dst_url").alias("dst"))
    return edges.agg(day.alias("day"))


def append_by_day(edges: DataFrame, folder: str) -> DataFrame:
    """Append the edges of ``(src, dst, day)`` to ``folder/lines``, one day after the other.

    Each day's lines are written elsewhere and moved in at once, so the folder never holds half
    a day and earlier files stay as they are.  A rerun after a stop goes on with the first day
    that the folder lacks.  Edges that would not load back from a line as they are go to
    ``folder/rejected``.  ``read_edges(spark, folder + '/lines', sep='\\t')`` loads all lines.

    Returns ``(day, new_edges, total_edges)``: lines of each day, and in the folder after it.
    """
    spark, staged = edges.sparkSession, new_run_dir(edges.sparkSession, "daily-edges")
    kept = loads_back(F.col("src"), F.col("dst")).alias("kept")
    # Files of one day each, of even size however many edges the day has.
    edges.select("src", "dst", kept, "day").hint("rebalance", "day").write.partitionBy("day").parquet(f"{staged}/edges")
    ready = spark.read.schema("src string, dst string, kept boolean, day date").parquet(f"{staged}/edges")
    counts = sorted(ready.where("kept").groupBy("day").count().collect())
    for day, _ in counts:
        target = f"{folder}/lines/day={day}"
        if path_exists(spark, target):
            continue
        lines = ready.where(F.col("day") == day).where("kept").select(F.concat_ws("\t", "src", "dst"))
        lines.write.text(f"{staged}/{day}")
        move_path(spark, f"{staged}/{day}", target)
    if not path_exists(spark, f"{folder}/rejected"):
        ready.where("not kept").select("src", "dst", "day").write.parquet(f"{staged}/rejected")
        move_path(spark, f"{staged}/rejected", f"{folder}/rejected")
    totals = accumulate(n for _, n in counts)
    rows = [(day, n, total) for (day, n), total in zip(counts, totals)]
    return spark.createDataFrame(rows, "day date, new_edges long, total_edges long")


def daily_edge_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the crawl graph day by day and report how the folder grows."""
    return append_by_day(first_days(read_table(spark, folder, "crawl_links")), new_run_dir(spark, "daily-export"))
