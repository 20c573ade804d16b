"""Near-duplicate documents by SimHash fingerprints and a vantage-point tree.

A vantage-point tree halves fingerprints by their Hamming distance to one of them.
By the triangle inequality, all fingerprints within ``radius`` bits of a query lie on one
side unless the query's own distance is within ``radius`` of the boundary.  The upper
levels of the tree, built on a bounded sample, deal all fingerprints to shards; a
fingerprint near boundaries is also looked up in the shards beyond them.  In a shard,
the tree goes on down to small leaves that are compared bit by bit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.components import connected_components
from linkrank.llm.tokens import text_slices
from linkrank.session import new_run_dir, work_root

SHARD = 16_384  # fingerprints that live in a shard, on average
SAMPLE = 8_192  # bound on the fingerprints that the upper tree levels are built on
_LEAF = 64
_BLOCK = 1 << 22  # comparisons at a time


def fingerprint(text: str | None, words: int, seed: int) -> int:
    """64 majority bits over the XXH64 of all runs of ``words`` words, repeats included."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    runs = max(1, len(found) - words + 1)
    starts = np.concatenate([[0], ends])[:runs].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[s : e - 1], seed) for s, e in zip(starts, ends[-runs:].tolist())], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > runs, bitorder="little").view("<i8")[0])


def _split(node: np.ndarray) -> tuple[np.uint64, int] | None:
    """A vantage point and the distance that halves ``node`` best, or None if nothing does."""
    vantage = node[0]
    distances = np.bitwise_count(node ^ vantage)
    middle = int(np.median(distances))
    for bound in (middle, middle + 1):
        if 0 < np.count_nonzero(distances < bound) < len(node):
            return vantage, bound
    return None


def plan_shards(sample: np.ndarray, depth: int):
    """The upper tree levels: nested ``(vantage, bound, nearer, farther)``; None is a shard."""
    if not depth or len(sample) < 2 or (split := _split(sample)) is None:
        return None
    near = np.bitwise_count(sample ^ split[0]) < split[1]
    return (*split, plan_shards(sample[near], depth - 1), plan_shards(sample[~near], depth - 1))


def _shards(tree, codes: np.ndarray, rows: np.ndarray, home: np.ndarray, radius: int, first: int = 0):
    """Yield ``(shard, rows, home)`` for all shards that the rows' balls of ``radius`` touch."""
    if tree is None:
        yield first, rows, home
        return first + 1
    vantage, bound, nearer, farther = tree
    distances = np.bitwise_count(codes[rows] ^ vantage).astype(np.int64)
    near = distances < bound
    reach = distances - radius < bound
    middle = yield from _shards(nearer, codes, rows[reach], (home & near)[reach], radius, first)
    reach = distances + radius >= bound
    return (yield from _shards(farther, codes, rows[reach], (home & ~near)[reach], radius, middle))


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows the same, smallest root."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def _link(codes: np.ndarray, homes: np.ndarray, queries: np.ndarray, radius: int, root: np.ndarray) -> None:
    """Unite every query with all homes within ``radius`` bits."""
    if not len(homes) or not len(queries):
        return
    split = _split(codes[homes]) if len(homes) > _LEAF else None
    if split is None:
        step = max(1, _BLOCK // len(homes))
        for at in range(0, len(queries), step):
            some = queries[at : at + step]
            q, h = np.nonzero(np.bitwise_count(codes[some][:, None] ^ codes[homes][None, :]) <= radius)
            _unite(root, some[q], homes[h])
        return
    vantage, bound = split
    near = np.bitwise_count(codes[homes] ^ vantage) < bound
    distances = np.bitwise_count(codes[queries] ^ vantage).astype(np.int64)
    _link(codes, homes[near], queries[distances - radius < bound], radius, root)
    _link(codes, homes[~near], queries[distances + radius >= bound], radius, root)


def close_pairs(codes: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``codes (code)`` within ``radius`` bits.

    Codes linked through others of the same shard share one link each, so a dense group
    gives as many links as it has codes, not one for each pair.
    """
    n = codes.count()
    depth = max(0, math.ceil(math.log2(max(n, 1) / SHARD)))
    sample = codes.orderBy(F.xxhash64("code"), "code").limit(SAMPLE) if depth else codes.limit(0)
    tree = plan_shards(np.array([r[0] for r in sample.collect()], np.int64).view(np.uint64), depth)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            every = np.arange(len(values))
            for shard, rows, home in _shards(tree, values, every, np.ones(len(values), bool), radius):
                columns = [np.full(len(rows), shard, np.int32), values[rows].view(np.int64), home]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shard", "code", "home"])

    def search(key, table):
        values, order = np.unique(table["code"].to_numpy(), return_index=True)
        home = table["home"].to_numpy()[order]
        root = np.arange(len(values))
        _link(values.view(np.uint64), np.flatnonzero(home), np.arange(len(values)), radius, root)
        linked = np.flatnonzero(root != np.arange(len(values)))
        return pa.table({"a": values[linked], "b": values[root[linked]]})

    dealt = codes.mapInArrow(deal, "shard int, code long, home boolean")
    return dealt.groupBy("shard").applyInArrow(search, "a long, b long")


def simhash_groups(docs: DataFrame, *, words: int = 3, radius: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id, code, component_id`` for every document ``(doc_id, text)``.

    ``code`` is the 64-bit fingerprint of the text in ASCII lower case.  Documents link
    when their codes differ in at most ``radius`` bits; ``component_id`` is the smallest
    ``doc_id`` in reach over such links.  Null and empty texts have code 0 and link like
    any other.  Repeated rows each get a row; a row without ``doc_id`` keeps a component
    unless it is alone.  Other columns are ignored.
    """
    work_root(docs.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=4 << 20):
            codes = [fingerprint(t, words, seed) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.int64())], ["doc_id", "code"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = rows.mapInArrow(read, "doc_id long, code long").checkpoint()
    codes = found.groupBy("code").agg(F.min("doc_id").alias("first")).persist(StorageLevel.MEMORY_AND_DISK)
    groups = connected_components(close_pairs(codes.select("code"), radius))
    # Every code with the smallest code of its component, then that component's first document.
    member = codes.join(groups.withColumnRenamed("node", "code"), "code", "left").select(
        "code", "first", F.coalesce("component", "code").alias("component")
    )
    first = member.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = member.join(first, "component").select("code", "component_id").checkpoint()
    codes.unpersist()
    return found.join(labels, "code").select("doc_id", "code", "component_id")


def keep_one_of_each_group(docs: DataFrame, *, words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` without documents that have a near duplicate with a smaller ``doc_id`` in reach.

    Rows without ``doc_id`` stay.
    """
    groups = simhash_groups(docs, words=words, radius=radius)
    path = new_run_dir(docs.sparkSession, "near-duplicates")
    groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_gone")).distinct().write.parquet(path)
    # Read back, the list has a known size, and Spark picks the join by it.
    gone = docs.sparkSession.read.schema("_gone long").parquet(path)
    return docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")
