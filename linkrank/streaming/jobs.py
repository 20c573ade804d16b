"""Structured Streaming jobs over the crawl stream and the change feed.

Every job reads a table as a stream, keeps its state in Spark's state store,
checkpoints to ``<out_dir>/checkpoint`` and writes changed keys per
micro-batch (see :mod:`linkrank.streaming.sinks`).  A rerun on the same
``out_dir`` resumes after the last committed batch, and the final tables do
not depend on where batch boundaries fall.

No watermark is set where the result must count rows in their own window
however late they arrive; the state then grows with the number of keys.  With
a bounded lateness, add ``withWatermark`` to let Spark drop old state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.operators.changes import is_valid_change, normalized_op
from linkrank.session import new_run_dir, table_path
from linkrank.streaming.sinks import KeyedUpdateLog, run_available
from linkrank.streaming.sources import read_table_stream

HOUR = "1 hour"


def _usable(df: DataFrame) -> DataFrame:
    return df.where(F.col("dst_url").isNotNull() & (F.col("dst_url") != ""))


def _quarantine_stream(df: DataFrame, out_dir: str, condition) -> None:
    query = (
        df.where(condition)
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/quarantine")
        .option("checkpointLocation", f"{out_dir}/checkpoint-quarantine")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _keyed(spark, stream: DataFrame, out_dir: str, name: str, keys: list[str], schema) -> DataFrame:
    log = KeyedUpdateLog(f"{out_dir}/{name}", keys)
    run_available(stream, f"{out_dir}/checkpoint-{name}", log.write_batch)
    return log.current(spark, schema)


EDGE_TABLE = T.StructType(
    [
        T.StructField("src", T.StringType()),
        T.StructField("dst", T.StringType()),
        T.StructField("first_seen", T.TimestampType()),
        T.StructField("last_seen", T.TimestampType()),
        T.StructField("observations", T.LongType()),
    ]
)


def stream_edge_table(links: DataFrame, out_dir: str) -> DataFrame:
    """Distinct crawl edges with first/last sighting and observation counts."""
    spark = links.sparkSession
    invalid = ~F.coalesce(F.col("dst_url").isNotNull() & (F.col("dst_url") != ""), F.lit(False))
    _quarantine_stream(links, out_dir, invalid)
    agg = (
        _usable(links)
        .groupBy(F.col("src_url").alias("src"), F.col("dst_url").alias("dst"))
        .agg(
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            F.count(F.lit(1)).alias("observations"),
        )
    )
    return _keyed(spark, agg, out_dir, "edges", ["src", "dst"], EDGE_TABLE)


EDGE_STATE = T.StructType(
    [
        T.StructField("src", T.StringType()),
        T.StructField("dst", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("change_id", T.LongType()),
    ]
)


def stream_edge_state(changes: DataFrame, out_dir: str) -> DataFrame:
    """Edge state upserted by edge; a change wins only if (changed_at,
    change_id) is greater than the stored one, and redelivered change ids are
    dropped by streaming de-duplication."""
    spark = changes.sparkSession
    _quarantine_stream(changes, out_dir, ~F.coalesce(is_valid_change(), F.lit(False)))
    state = (
        changes.where(is_valid_change())
        .dropDuplicates(["change_id"])
        .groupBy(F.col("src_url").alias("src"), F.col("dst_url").alias("dst"))
        .agg(F.max(F.struct("changed_at", "change_id", normalized_op(F.col("op")).alias("op"))).alias("_w"))
        .select(
            "src",
            "dst",
            F.col("_w.op").alias("op"),
            F.col("_w.changed_at").alias("changed_at"),
            F.col("_w.change_id").alias("change_id"),
        )
    )
    return _keyed(spark, state, out_dir, "edge_state", ["src", "dst"], EDGE_STATE)


IN_DEGREES = T.StructType([T.StructField("id", T.StringType()), T.StructField("in_degree", T.LongType())])


def stream_in_degrees(links: DataFrame, out_dir: str) -> DataFrame:
    """Distinct in-link counts per target page."""
    counts = (
        _usable(links)
        .select(F.col("src_url").alias("src"), F.col("dst_url").alias("id"))
        .dropDuplicates(["src", "id"])
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("in_degree"))
    )
    return _keyed(links.sparkSession, counts, out_dir, "in_degrees", ["id"], IN_DEGREES)


DEAD_END_STATE = T.StructType([T.StructField("id", T.StringType()), T.StructField("links_out", T.BooleanType())])


def stream_dead_ends(links: DataFrame, out_dir: str) -> DataFrame:
    """Pages that are linked to but never link out, over the stream so far."""
    ends = _usable(links).select(
        F.explode(
            F.array(
                F.struct(F.col("src_url").alias("id"), F.lit(True).alias("out")),
                F.struct(F.col("dst_url").alias("id"), F.lit(False).alias("out")),
            )
        ).alias("e")
    ).select("e.id", "e.out")
    state = ends.groupBy("id").agg(F.max("out").alias("links_out"))
    table = _keyed(links.sparkSession, state, out_dir, "vertices", ["id"], DEAD_END_STATE)
    return table.where(~F.col("links_out")).select("id")


WINDOW_COUNT = T.StructType(
    [T.StructField("window_start", T.TimestampType()), T.StructField("n", T.LongType())]
)
WINDOW_KIND_COUNT = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def stream_hourly_link_counts(links: DataFrame, out_dir: str) -> DataFrame:
    """Per UTC hour of ``seen_at``: rows, distinct source pages and distinct
    usable edges.

    Two streaming queries share the source: a plain count, and a count after
    streaming de-duplication of ``(hour, kind, key)`` facts.
    """
    spark = links.sparkSession
    hourly = links.withColumn("window_start", F.window("seen_at", HOUR).start)
    rows = hourly.groupBy("window_start").agg(F.count(F.lit(1)).alias("n"))
    links_per_hour = _keyed(spark, rows, out_dir, "links", ["window_start"], WINDOW_COUNT)
    facts = hourly.select(
        "window_start",
        F.explode(
            F.array(
                F.struct(F.lit("pages").alias("kind"), F.col("src_url").alias("k1"), F.lit("").alias("k2")),
                F.when(
                    F.col("dst_url").isNotNull() & (F.col("dst_url") != ""),
                    F.struct(
                        F.lit("distinct_edges").alias("kind"),
                        F.col("src_url").alias("k1"),
                        F.col("dst_url").alias("k2"),
                    ),
                ),
            )
        ).alias("f"),
    ).where(F.col("f").isNotNull())
    distinct_counts = (
        facts.select("window_start", "f.kind", "f.k1", "f.k2")
        .dropDuplicates(["window_start", "kind", "k1", "k2"])
        .groupBy("window_start", "kind")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_kind = _keyed(spark, distinct_counts, out_dir, "distinct", ["window_start", "kind"], WINDOW_KIND_COUNT)
    pivot = per_kind.groupBy("window_start").agg(
        F.sum(F.when(F.col("kind") == "pages", F.col("n"))).alias("pages"),
        F.sum(F.when(F.col("kind") == "distinct_edges", F.col("n"))).alias("distinct_edges"),
    )
    return links_per_hour.join(pivot, "window_start", "left").select(
        "window_start",
        F.col("n").alias("links"),
        F.coalesce(F.col("pages"), F.lit(0)).cast("bigint").alias("pages"),
        F.coalesce(F.col("distinct_edges"), F.lit(0)).cast("bigint").alias("distinct_edges"),
    )


CHANGE_COUNTS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("op", T.StringType()),
        T.StructField("changes", T.LongType()),
    ]
)


def stream_hourly_change_counts(changes: DataFrame, out_dir: str) -> DataFrame:
    """Valid additions and removals per UTC hour of ``changed_at``."""
    counts = (
        changes.where(is_valid_change())
        .dropDuplicates(["change_id"])
        .select(
            F.window("changed_at", HOUR).start.alias("window_start"),
            normalized_op(F.col("op")).alias("op"),
        )
        .groupBy("window_start", "op")
        .agg(F.count(F.lit(1)).alias("changes"))
    )
    return _keyed(changes.sparkSession, counts, out_dir, "changes", ["window_start", "op"], CHANGE_COUNTS)


def _crawl_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_stream(spark, table_path(folder, "crawl_links"))


def _change_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_stream(spark, table_path(folder, "link_changes"))


def crawl_edges_stream_load(spark: SparkSession, folder: str) -> DataFrame:
    return stream_edge_table(_crawl_stream(spark, folder), new_run_dir(spark, "stream-edges"))


def edge_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_edge_state(_change_stream(spark, folder), new_run_dir(spark, "stream-edge-state"))


def in_degree_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_in_degrees(_crawl_stream(spark, folder), new_run_dir(spark, "stream-in-degree"))


def dead_ends_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_dead_ends(_crawl_stream(spark, folder), new_run_dir(spark, "stream-dead-ends"))


def hourly_link_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_hourly_link_counts(_crawl_stream(spark, folder), new_run_dir(spark, "stream-hourly"))


def hourly_change_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_hourly_change_counts(
        _change_stream(spark, folder), new_run_dir(spark, "stream-change-counts")
    )
