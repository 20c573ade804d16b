"""Streaming reads of stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder of files or one file).

    The schema is taken from the files once, up front, as streaming reads need
    a fixed schema.  A single-file table is streamed from its folder with a
    file-name filter, since a file stream source lists folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if path.endswith(".parquet") and not os.path.isdir(path) and "://" not in path:
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
