"""Edge tables derived from the stored tables of a data folder.

* crawl graph: ``crawl_links`` rows with a usable ``dst_url`` (neither null
  nor empty); ids are the exact URL strings.
* integer graph: ``id_lines`` parsed as white-space separated 64-bit ids.
* title graph: ``title_lines`` parsed as tab-separated string ids.
* trade graph: customer → part for every order line (shared order tables).
* supply graph: part ↔ supplier for every order line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import read_table
from linkrank.sources.edge_lines import (
    classify_tab_lines,
    classify_whitespace_lines,
    parse_tab_lines,
    parse_whitespace_lines,
)


def usable_link():
    """A crawl row is an edge when its target is neither null nor empty."""
    return F.col("dst_url").isNotNull() & (F.col("dst_url") != "")


def crawl_rows(spark: SparkSession, folder: str) -> DataFrame:
    """``(src, dst)`` for every usable crawl row, repeats kept."""
    return (
        read_table(spark, folder, "crawl_links")
        .where(usable_link())
        .select(F.col("src_url").alias("src"), F.col("dst_url").alias("dst"))
    )


def crawl_skipped(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl rows set aside because their target is null or empty."""
    return read_table(spark, folder, "crawl_links").where(~F.coalesce(usable_link(), F.lit(False)))


def crawl_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct crawl edges."""
    return crawl_rows(spark, folder).dropDuplicates(["src", "dst"])


def id_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "id_lines")


def title_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "title_lines")


def int_edge_rows(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, line_no, src, dst)`` with 64-bit ids."""
    return parse_whitespace_lines(id_lines(spark, folder), "long")


def int_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Integer edge rows ``(src, dst)``, repeats kept."""
    return int_edge_rows(spark, folder).select("src", "dst")


def int_classified(spark: SparkSession, folder: str) -> DataFrame:
    return classify_whitespace_lines(id_lines(spark, folder), "long")


def title_edge_rows(spark: SparkSession, folder: str) -> DataFrame:
    return parse_tab_lines(title_lines(spark, folder))


def title_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Title edge rows ``(src, dst)``, repeats kept."""
    return title_edge_rows(spark, folder).select("src", "dst")


def title_classified(spark: SparkSession, folder: str) -> DataFrame:
    return classify_tab_lines(title_lines(spark, folder))


def trade_graph(spark: SparkSession, folder: str) -> DataFrame:
    """``o_custkey → l_partkey`` for every line item with a matching order.

    Customer and part keys share one integer id space, which gives the graph
    cycles and self-loops.
    """
    orders = read_table(spark, folder, "orders").select("o_orderkey", "o_custkey")
    items = read_table(spark, folder, "lineitem").select("l_orderkey", "l_partkey")
    return (
        items.join(orders, items.l_orderkey == orders.o_orderkey)
        .where(F.col("o_custkey").isNotNull() & F.col("l_partkey").isNotNull())
        .select(
            F.col("o_custkey").cast("bigint").alias("src"),
            F.col("l_partkey").cast("bigint").alias("dst"),
        )
    )


def supply_graph(spark: SparkSession, folder: str) -> DataFrame:
    """``p<part> → s<supplier>`` and its reverse for every line item."""
    items = (
        read_table(spark, folder, "lineitem")
        .where(F.col("l_partkey").isNotNull() & F.col("l_suppkey").isNotNull())
        .select(
            F.concat(F.lit("p"), F.col("l_partkey").cast("string")).alias("p"),
            F.concat(F.lit("s"), F.col("l_suppkey").cast("string")).alias("s"),
        )
    )
    return items.select(
        F.explode(
            F.array(
                F.struct(F.col("p").alias("src"), F.col("s").alias("dst")),
                F.struct(F.col("s").alias("src"), F.col("p").alias("dst")),
            )
        ).alias("e")
    ).select("e.src", "e.dst")
