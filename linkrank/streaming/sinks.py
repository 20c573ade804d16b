"""Idempotent sinks for update-mode streaming results.

Structured Streaming's file sink only appends.  For results that change by
key (update mode), each micro-batch's changed rows are written to their own
``epoch=<batch id>`` folder with overwrite, so a batch replayed after a
restart replaces its own output instead of adding to it.  The current table
is the row of the latest epoch for every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.session import delete_path, path_exists


class KeyedUpdateLog:
    """Per-epoch update folders under ``path``, read back as latest-per-key."""

    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = keys

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/epoch={epoch_id}")

    def current(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The latest row per key, as a DataFrame with ``schema``."""
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], schema)
        log = spark.read.parquet(self.path)
        values = [f.name for f in schema.fields if f.name not in self.keys]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("epoch")).alias("_row")
        )
        return latest.select(*[F.col(k) for k in self.keys], *[F.col(f"_row.{v}").alias(v) for v in values]).select(
            *[F.col(f.name).cast(f.dataType) for f in schema.fields]
        )


def run_available(query_builder, checkpoint: str, sink, mode: str = "update") -> None:
    """Run a streaming query over all data available now, then stop.

    ``query_builder`` is a streaming DataFrame; ``sink(batch, epoch_id)`` is
    called per micro-batch.  Rerunning with the same ``checkpoint`` resumes
    after the last committed batch.
    """
    query = (
        query_builder.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class SmallestRowTable:
    """A table with one row per key, written batch by batch: the smallest of all rows seen.

    Each micro-batch has its own folder, so a batch that is replayed after a restart replaces
    its own rows.  Since only the smallest row counts, it doesn't matter how rows are spread
    over batches or whether one comes twice.  :meth:`compact` merges what was written so far.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: str):
        self.spark, self.path, self.keys, self.schema = spark, path.rstrip("/"), keys, schema
        self.written: list[int] = []

    def write_batch(self, batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batches/batch={number}")
        self.written.append(number)

    def _stored(self, name: str, number: str) -> DataFrame:
        """Rows of one kind of folder, with the number of their folder."""
        schema = f"{self.schema}, {number} long"
        if not path_exists(self.spark, f"{self.path}/{name}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def _rows(self) -> tuple[DataFrame, int | None]:
        """All rows that still count, and the last batch among them."""
        merged, batches = self._stored("merged", "until"), self._stored("batches", "batch")
        until = merged.agg(F.max("until")).first()[0]
        new = batches if until is None else batches.where(F.col("batch") > until)
        last = new.agg(F.max("batch")).first()[0]
        return merged.where(F.col("until") == F.lit(until)).drop("until").unionByName(new.drop("batch")), last

    def _smallest(self, rows: DataFrame) -> DataFrame:
        columns = [c for c in rows.columns if c not in self.keys]
        found = rows.groupBy(*self.keys).agg(F.min(F.struct(*columns)).alias("_row"))
        return found.select(*self.keys, "_row.*").select(*rows.columns)

    def current(self) -> DataFrame:
        return self._smallest(self._rows()[0])

    def compact(self) -> None:
        """Merge all batches into one folder; those that this object wrote are removed."""
        rows, last = self._rows()
        if last is None:
            return
        self._smallest(rows).write.parquet(f"{self.path}/merged/until={last}")
        while self.written:
            delete_path(self.spark, f"{self.path}/batches/batch={self.written.pop()}")
