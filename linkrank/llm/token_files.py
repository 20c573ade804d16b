"""Token ids of a corpus in compressed files, ordered by document.

A file row is a segment: the ids of consecutive documents as checksummed blocks
(see :mod:`linkrank.llm.id_coding`) with the documents' ids and lengths beside them.
Segments are stored as Parquet, so Spark commits, splits and prunes them on any
store, and a reader can take the lengths without touching the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.id_coding import decode_ids, encode_ids
from linkrank.llm.tokens import encode_texts, text_slices

SEGMENTS = """part int, before long, n_ids long, doc_ids array<long>, lengths array<long>,
    payload binary, block_sizes array<long>, block_checksums array<long>"""
DOCUMENTS = "part int, before long, doc_id long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, *, keeps_spaces: bool = False
) -> None:
    """Encode all documents ``(doc_id, text)`` and write them to ``path`` in ``doc_id`` order.

    ``end_id`` follows each document's ids.  A null text counts as empty, documents with
    the same ``doc_id`` stay separate in an order of their own, and an empty table gives
    a file without segments.  ``path`` must not exist yet.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in text_slices(batches):
            ids, lengths = encode_texts(tokenizer_path, batch.column("text"), keeps_spaces, end_id)
            payload, sizes, checksums = encode_ids(ids)
            lists = [pa.array([x], pa.list_(pa.int64())) for x in (batch.column("doc_id").to_pylist(), lengths, sizes, checksums)]
            longs = [pa.array([x], pa.int64()) for x in (before, len(ids))]
            columns = [pa.array([part], pa.int32()), *longs, *lists[:2], pa.array([payload], pa.binary()), *lists[2:]]
            names = ["part", "before", "n_ids", "doc_ids", "lengths", "payload", "block_sizes", "block_checksums"]
            yield pa.RecordBatch.from_arrays(columns, names)
            before += len(ids)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Range partitions keep the number order across files.
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id, start`` (ids before it), ``n_tokens, ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.  Blocks are checked against
    their checksums; a damaged one fails the read.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = {n: batch.column(n)[row] for n in batch.schema.names}
                sizes, checksums, lengths = (
                    part[n].values.to_numpy() for n in ("block_sizes", "block_checksums", "lengths")
                )
                ids = decode_ids(part["payload"].as_buffer(), sizes, checksums, part["n_ids"].as_py())
                bounds = np.concatenate([[0], np.cumsum(lengths)])
                binary = pa.Array.from_buffers(
                    pa.binary(), len(lengths), [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
                )
                number = pa.array(np.full(len(lengths), part["part"].as_py(), np.int32))
                columns = [number, pa.array(bounds[:-1] + part["before"].as_py()), part["doc_ids"].values, pa.array(lengths), binary]
                yield pa.RecordBatch.from_arrays(columns, ["part", "before", "doc_id", "n_tokens", "ids"])

    segments = spark.read.schema(SEGMENTS).parquet(path)
    # One row for each task that wrote, so the window and the broadcast stay small.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")
    )
    return (
        segments.mapInArrow(decode, DOCUMENTS)
        .join(F.broadcast(offsets), "part")
        .select("doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids")
    )
