"""Parse raw edge-list lines into edge tables.

Input is a table of lines ``(file_name, line_no, value)``, as read by
:func:`linkrank.sources.text_files.read_line_files` or stored that way.  Each
line is classified as ``blank``, ``comment``, ``edge`` or ``malformed``.

Two formats are supported:

* white-space separated (``parse_whitespace_lines``): the first two tokens are
  source and target, later tokens are ignored; ids are kept as written
  (``id_type='string'``) or read as signed 64-bit integers (``id_type='long'``,
  so ``0006`` and ``6`` are one vertex);
* tab separated (``parse_tab_lines``): ids may contain spaces; the first two
  tab fields are kept exactly, later fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import is_blank, is_comment, tab_fields, to_long, tokens

LINE_COLUMNS = ["file_name", "line_no", "value"]


def _kind(value: Column, malformed_reason: Column) -> Column:
    return (
        F.when(is_blank(value), F.lit("blank"))
        .when(is_comment(value), F.lit("comment"))
        .when(malformed_reason.isNotNull(), F.lit("malformed"))
        .otherwise(F.lit("edge"))
    )


def classify_whitespace_lines(lines: DataFrame, id_type: str = "long") -> DataFrame:
    """Every line with its kind, tokens and parsed endpoints.

    Columns: file_name, line_no, value, kind, reason, src_text, dst_text,
    src, dst, extra (more than two tokens).  ``reason`` is ``one_token`` or
    ``not_integer`` for malformed lines, else null.
    """
    if id_type not in ("long", "string"):
        raise ValueError("id_type must be 'long' or 'string'")
    toks = tokens(F.col("value"))
    staged = lines.select(*LINE_COLUMNS).withColumn("_tokens", toks)
    n = F.size("_tokens")
    src_text = F.get(F.col("_tokens"), 0)
    dst_text = F.get(F.col("_tokens"), 1)
    if id_type == "long":
        src, dst = to_long(src_text), to_long(dst_text)
        reason = F.when(n < 2, F.lit("one_token")).when(
            src.isNull() | dst.isNull(), F.lit("not_integer")
        )
    else:
        src, dst = src_text, dst_text
        reason = F.when(n < 2, F.lit("one_token"))
    blank_or_comment = is_blank(F.col("value")) | is_comment(F.col("value"))
    reason = F.when(~blank_or_comment, reason)
    return staged.select(
        *LINE_COLUMNS,
        _kind(F.col("value"), reason).alias("kind"),
        reason.alias("reason"),
        src_text.alias("src_text"),
        dst_text.alias("dst_text"),
        src.alias("src"),
        dst.alias("dst"),
        (n > 2).alias("extra"),
    )


def classify_tab_lines(lines: DataFrame) -> DataFrame:
    """Every tab-separated line with its kind and fields.

    Columns: file_name, line_no, value, kind, reason, src, dst, extra (more
    than two tab fields).  ``reason`` is ``no_tab`` or ``empty_id`` for
    malformed lines.
    """
    staged = lines.select(*LINE_COLUMNS).withColumn("_fields", tab_fields(F.col("value")))
    n = F.size("_fields")
    src = F.get(F.col("_fields"), 0)
    dst = F.get(F.col("_fields"), 1)
    blank_or_comment = is_blank(F.col("value")) | is_comment(F.col("value"))
    reason = F.when(~blank_or_comment, F.when(n < 2, F.lit("no_tab")).when(
        (src == "") | (dst == ""), F.lit("empty_id")
    ))
    return staged.select(
        *LINE_COLUMNS,
        _kind(F.col("value"), reason).alias("kind"),
        reason.alias("reason"),
        src.alias("src"),
        dst.alias("dst"),
        (n > 2).alias("extra"),
    )


def parse_whitespace_lines(lines: DataFrame, id_type: str = "long") -> DataFrame:
    """Edge rows ``(file_name, line_no, src, dst)`` of white-space separated lines.

    Blank and comment lines are skipped and malformed lines dropped; use
    :func:`malformed_lines` to quarantine them.  Repeated lines give repeated
    rows.
    """
    return (
        classify_whitespace_lines(lines, id_type)
        .where(F.col("kind") == "edge")
        .select("file_name", "line_no", "src", "dst")
    )


def parse_tab_lines(lines: DataFrame) -> DataFrame:
    """Edge rows ``(file_name, line_no, src, dst)`` of tab-separated lines."""
    return (
        classify_tab_lines(lines)
        .where(F.col("kind") == "edge")
        .select("file_name", "line_no", "src", "dst")
    )


def malformed_lines(classified: DataFrame, source: str) -> DataFrame:
    """Quarantine rows ``(source, file_name, line_no, value, reason)``."""
    return classified.where(F.col("kind") == "malformed").select(
        F.lit(source).alias("source"), "file_name", "line_no", "value", "reason"
    )


def line_profile(classified: DataFrame, source: str) -> DataFrame:
    """Per file: counts of all, blank, comment, malformed, edge, extra-column and
    repeated edge lines.

    A repeated line is an edge line whose exact value occurred on an earlier
    line of the same file, so each distinct edge value adds its copies minus
    one.  That is computed with an aggregate per ``(file, value)`` rather than a
    window over a whole file, so a large file is not funnelled into one task.
    """
    per_file = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"),
        F.count_if(F.col("kind") == "comment").alias("comment_lines"),
        F.count_if(F.col("kind") == "malformed").alias("malformed_lines"),
        F.count_if(F.col("kind") == "edge").alias("edge_lines"),
        F.count_if((F.col("kind") == "edge") & F.col("extra")).alias("extra_lines"),
    )
    repeats = (
        classified.where(F.col("kind") == "edge")
        .groupBy("file_name", "value")
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("file_name")
        .agg(F.sum(F.col("copies") - 1).alias("repeated_lines"))
    )
    return per_file.join(repeats, "file_name", "left").select(
        F.lit(source).alias("source"),
        "file_name",
        "lines",
        "blank_lines",
        "comment_lines",
        "malformed_lines",
        "edge_lines",
        "extra_lines",
        F.coalesce(F.col("repeated_lines"), F.lit(0)).cast("bigint").alias("repeated_lines"),
    )
