"""Read and write edge lists as plain text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.text import is_blank, is_comment
from linkrank.session import stored
from linkrank.sources.edge_lines import classify_tab_lines, classify_whitespace_lines


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as ``(file_name, line_no, value)``.

    ``line_no`` is the 1-based line number within each file.  Spark reads a
    large file as several splits, in order; lines are numbered within each
    split and offset by the line counts of the earlier splits of the same file,
    so no file is funnelled through one task.
    """
    raw = (
        spark.read.text(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("value"),
        )
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    raw = stored(raw)
    per_split = raw.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_mid").alias("_first")
    )
    offsets = per_split.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_rows").over(
                Window.partitionBy("file_name")
                .orderBy("_block")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("file_name", "_block", "_offset", "_first")
    return raw.join(offsets, ["file_name", "_block"]).select(
        "file_name",
        (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "value",
    )


def read_edges(
    spark: SparkSession,
    path: str,
    id_type: str = "string",
    sep: str | None = None,
    on_malformed: str = "fail",
) -> DataFrame:
    """Edges ``(src, dst)`` of the text files under ``path``, repeats kept.

    Ids are separated by white space, or with ``sep='\\t'`` by tabs only, so that they may hold
    spaces.  ``id_type='long'`` reads them as 64-bit integers.  Blank and comment lines are
    skipped.  A malformed line stops the job that reads the edges, unless
    ``on_malformed='drop'`` leaves such lines out.
    """
    if sep not in (None, "\t"):
        raise ValueError("sep must be None (white space) or a tab")
    if on_malformed not in ("fail", "drop"):
        raise ValueError("on_malformed must be 'fail' or 'drop'")
    if sep and id_type != "string":
        raise ValueError("ids of tab-separated files are strings")
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"), "value"
    )
    classified = classify_tab_lines(lines) if sep else classify_whitespace_lines(lines, id_type)
    is_edge = F.col("kind") == "edge"
    if on_malformed == "fail":
        message = F.concat(F.lit("malformed edge line in "), "file_name", F.lit(": "), "value")
        is_edge = F.when(F.col("kind") == "malformed", F.raise_error(message).cast("boolean")).otherwise(is_edge)
    return classified.where(is_edge).select("src", "dst")


def loads_back(src: Column, dst: Column) -> Column:
    """Whether the line ``src<TAB>dst`` reads as that edge, not as another, a comment or a bad line."""
    line = F.concat_ws("\t", src, dst)
    whole = ~(src.rlike("[\\t\\r\\n]") | dst.rlike("[\\t\\r\\n]"))
    return whole & (src != "") & (dst != "") & ~is_blank(line) & ~is_comment(line)


def edge_lines(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split edges into writable ``src<TAB>dst`` lines and unwritable edges.

    An id holding a tab, CR or LF cannot be written without changing the edge
    a reader would see, so such edges are returned separately for reporting.
    """
    bad = F.col("src").rlike("[\\t\\r\\n]") | F.col("dst").rlike("[\\t\\r\\n]")
    lines = edges.where(~bad).select(F.concat_ws("\t", "src", "dst").alias("line"))
    rejected = edges.where(bad).select("src", "dst")
    return lines, rejected


def write_edges(edges: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write edges as ``src<TAB>dst`` text lines; returns the rejected edges.

    ``mode='append'`` adds new part files to an existing folder and leaves the
    files already there untouched.
    """
    lines, rejected = edge_lines(edges)
    lines.write.mode(mode).text(path)
    return rejected


# Line formats for rank output: '<id> has rank: <r>.' (the default), a
# comma-separated '<id>, <r>' and 'Rank of <id> = <r>.'; the last two were
# written with 20 decimals.
RANK_LINE_STYLES = {
    "has_rank": ("%s has rank: %.{d}f.", 9),
    "csv": ("%s, %.{d}f", 20),
    "rank_of": ("Rank of %s = %.{d}f.", 20),
}


def rank_lines(ranks: DataFrame, digits: int | None = None, style: str = "has_rank") -> DataFrame:
    """``(id, rank, line)`` with one formatted text line per vertex, fixed point.

    ``style`` picks the line format from ``RANK_LINE_STYLES``; ``digits``
    overrides that style's number of decimals.
    """
    if style not in RANK_LINE_STYLES:
        raise ValueError(f"style must be one of {sorted(RANK_LINE_STYLES)}")
    template, default_digits = RANK_LINE_STYLES[style]
    fmt = template.replace("{d}", str(default_digits if digits is None else int(digits)))
    return ranks.select("id", "rank", F.format_string(fmt, F.col("id"), F.col("rank")).alias("line"))


def write_rank_lines(ranks: DataFrame, path: str, digits: int | None = None, style: str = "has_rank") -> None:
    """Write one formatted rank line per vertex to a new text folder."""
    rank_lines(ranks, digits, style).select("line").write.mode("errorifexists").text(path)
