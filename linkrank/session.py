"""Session helpers: where jobs keep their materialized state."""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    It is the session's checkpoint directory (``spark.checkpoint.dir``), which
    on a cluster must name storage that every executor can reach.  Only a local
    session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running iterative jobs"
            )
        configured = tempfile.mkdtemp(prefix="linkrank-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once, with its rows in the checkpoint folder.

    For tables that a job reads several times, or whose row numbers must not change when a
    task is run again.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _file_system(spark: SparkSession, path: str):
    """``path`` and its file system as Hadoop objects."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove ``path`` through its Hadoop file system; only for what the same run wrote."""
    target, files = _file_system(spark, path)
    files.delete(target, True)


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder that the same run wrote to a place that is still free."""
    source, files = _file_system(spark, source)
    target, _ = _file_system(spark, target)
    files.mkdirs(target.getParent())
    if not files.rename(source, target):
        raise OSError(f"could not move {source} to {target}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    target, files = _file_system(spark, path)
    return files.exists(target)


def write_record(spark: SparkSession, path: str, record: dict) -> None:
    """Write a small record as one line of JSON, for jobs that keep track of their progress."""
    target, files = _file_system(spark, path)
    stream = files.create(target, True)
    stream.write(bytearray(json.dumps(record, sort_keys=True) + "\n", "utf-8"))
    stream.close()


def repeat_step(start: DataFrame, step: Callable[[DataFrame, int], DataFrame], going: str) -> DataFrame:
    """Apply ``step(table, turn)``, with turns from 1, until no row fulfils the condition ``going``.

    Each turn's table is written to a folder of this run, which cuts the lineage, and the one
    before it is removed.
    """
    spark, root, turn, left = start.sparkSession, new_run_dir(start.sparkSession, "turns"), 0, 1
    table = start
    while left:
        turn += 1
        after, seen = step(table, turn), Observation()
        after.observe(seen, F.expr(f"count_if({going})").alias("left")).write.parquet(f"{root}/{turn}")
        if turn > 1:
            delete_path(spark, f"{root}/{turn - 1}")
        table, left = spark.read.schema(after.schema).parquet(f"{root}/{turn}"), seen.get["left"]
    return table


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<name>.parquet`` in ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str):
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def num_partitions(spark: SparkSession, requested: int | None = None) -> int:
    """Partition count for shuffles: the request, else the session's setting."""
    if requested:
        return int(requested)
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
