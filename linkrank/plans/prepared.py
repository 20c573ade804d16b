"""A graph made ready for ranking: vertices and links in blocks, so that updates move only ranks.

* Every id gets a long key, its own value or a hash of the text that no other id here shares, and
  every key belongs to a block.  Repeated edge rows become one pair with a weight.
* The links into a block are kept together.  They name their sources by *slot*: the place of the
  source's share among all shares that the block is sent.
* A block's *routes* say which of its vertices' shares each block needs, in slot order.  So an
  update sends a share once to each block that needs it, as a bare number without its id, and a
  hub with very many links sends one to each block at most.
* The number of blocks grows with the number of pairs.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.session import delete_path, new_run_dir

PAIRS_A_BLOCK = 4_000_000
#: Smaller graphs take fewer blocks than there are cores.
LEAST_PAIRS_A_BLOCK = 100_000
LINKS_A_ROW = 2_000_000

#: ``part`` says what a row holds, each column an array of numbers:
#: ``links``     a: slots of the sources, b: places of the targets in the block, c: weights unless all are 1
#: ``vertices``  a: out-degrees, b: distinct targets, c: distinct sources, d: keys; in order of the keys
#: ``route``     a: places of the vertices whose shares go to the block ``peer``
#: ``wanted``    a: keys of sources in this block that ``peer`` has links from, b: their pairs, c: their weights
BLOCK_SCHEMA = "block int, part string, peer int, a binary, b binary, c binary, d binary"


@dataclass
class PreparedGraph:
    """Persisted links and the vertex table of a graph.

    Made by :func:`prepare_graph`; any number of ranking runs can share one, and its owner
    calls :meth:`release` when done.
    """

    vertices: DataFrame  # block, keys, out_degree, out_pairs, in_pairs: arrays, one row a block
    normal: DataFrame  # links, vertices and routes, see BLOCK_SCHEMA (partitioned by block, persisted)
    blocks: int
    n: int
    n_sources: int
    n_dead_ends: int
    n_edges: int
    id_type: T.DataType
    dictionary: DataFrame | None = None  # (id, vid) when string ids are encoded
    content: dict = field(default_factory=dict)  # count and digest of the pairs, see edge_content
    scratch: list[str] = field(default_factory=list)  # folders that this graph made for itself

    def decode(self, table: DataFrame) -> DataFrame:
        """Map the loop's long vertex ids back to the original ids."""
        other = [c for c in table.columns if c != "id"]
        if self.dictionary is None:
            return table.select(F.col("id").cast(self.id_type).alias("id"), *other)
        names = self.dictionary.withColumnRenamed("id", "_orig")
        return table.join(names, F.col("id") == F.col("vid")).select(F.col("_orig").alias("id"), *other)

    def encode(self, table: DataFrame) -> DataFrame:
        """Rows of ``table`` whose ``id`` is a vertex, with the loop's vertex ids."""
        if self.dictionary is None:
            return table
        other = [c for c in table.columns if c != "id"]
        return table.join(self.dictionary, "id").select(F.col("vid").alias("id"), *other)

    def release(self) -> None:
        """Free the persisted links and the files behind them."""
        self.normal.unpersist()
        while self.scratch:
            delete_path(self.normal.sparkSession, self.scratch.pop())


def numbers(cell: pa.Scalar, kind: type = np.int64) -> np.ndarray:
    """The array in a binary cell."""
    return np.frombuffer(cell.as_buffer(), kind)


def block_rows(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    """Rows for Spark; arrays become binary cells."""
    cells = [[v.tobytes() if isinstance(v, np.ndarray) else v for v in column] for column in zip(*rows)]
    return pa.table([pa.array(c, f.type) for c, f in zip(cells or [[]] * len(schema), schema)], schema=schema)


_BLOCK_ARROW = pa.schema(
    [("block", pa.int32()), ("part", pa.string()), ("peer", pa.int32()), *[(c, pa.binary()) for c in "abcd"]]
)


def _link_block(members: pa.Table, pairs: pa.Table) -> pa.Table:
    """The links into a block, and what it wants from the blocks of their sources."""
    block, keys = members["block"][0].as_py(), np.sort(members["key"].to_numpy())
    source, target, weight, peer = (pairs[c].to_numpy() for c in ("src", "dst", "w", "peer"))
    place = np.searchsorted(keys, target).astype(np.int32)
    rows = [(block, "vertices", None, None, None, np.bincount(place, minlength=len(keys)), None)]
    names, first, slot = np.unique(source, return_index=True, return_inverse=True)
    order = np.lexsort((names, peer[first]))
    number = np.empty(len(order), np.int32)
    number[order] = np.arange(len(order), dtype=np.int32)
    slot, names, peers = number[slot], names[order], peer[first][order]
    n_pairs = np.bincount(slot, minlength=len(names))
    degree = np.zeros(len(names), np.int64)
    np.add.at(degree, slot, weight)
    for other in np.unique(peers):
        a, b = np.searchsorted(peers, [other, other + 1])
        rows.append((int(other), "wanted", block, names[a:b], n_pairs[a:b], degree[a:b], None))
    by_slot = np.argsort(slot, kind="stable")
    for start in range(0, len(slot), LINKS_A_ROW):
        some = by_slot[start : start + LINKS_A_ROW]
        w = weight[some].astype(np.float64)
        rows.append((block, "links", None, slot[some], place[some], None if (w == 1).all() else w, None))
    return block_rows(rows, _BLOCK_ARROW)


def _vertex_block(members: pa.Table, wanted: pa.Table) -> pa.Table:
    """The degrees of a block's vertices, and its routes to the blocks that want their shares."""
    block, keys = members["block"][0].as_py(), np.sort(members["key"].to_numpy())
    degree, n_pairs, n_sources, rows = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64), None, []
    for part, peer, a, b, c in zip(*(wanted[name] for name in ("part", "peer", "a", "b", "c"))):
        if part.as_py() == "vertices":
            n_sources = numbers(c)
            continue
        place = np.searchsorted(keys, numbers(a)).astype(np.int32)
        n_pairs[place] += numbers(b)
        degree[place] += numbers(c)
        rows.append((block, "route", peer.as_py(), place, None, None, None))
    return block_rows([(block, "vertices", None, degree, n_pairs, n_sources, keys), *rows], _BLOCK_ARROW)


def vertex_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(id, ...)`` from arrays: ``keys`` become ids, ``rank`` is of doubles and others are of longs."""
    for batch in batches:
        for i in range(batch.num_rows):
            cells = {name: batch[name][i] for name in batch.schema.names if name != "block"}
            columns = {name: numbers(v, np.float64 if name == "rank" else np.int64) for name, v in cells.items()}
            table = pa.table({"id" if name == "keys" else name: v for name, v in columns.items()})
            yield from table.to_batches(max_chunksize=100_000)


def _key(seed: int, column: str, encode: bool) -> F.Column:
    """The long key of an id; null stays null."""
    named = F.xxhash64(F.lit(seed), F.col(column)) if encode else F.col(column).cast("long")
    return F.when(F.col(column).isNotNull(), named)


def weighted_pairs(edges: DataFrame, distinct: bool, seed: int = 0) -> DataFrame:
    """``(src, dst, w)``: distinct pairs of keys with their number of rows, or with 1 if ``distinct``."""
    encode = not isinstance(edges.schema["src"].dataType, T.IntegralType)
    weight = F.lit(1).cast("bigint") if distinct else F.count(F.lit(1))
    ends = [_key(seed, end, encode).alias(end) for end in ("src", "dst")]
    return edges.select(*ends).groupBy("src", "dst").agg(weight.alias("w"))


def _content(name: str) -> tuple[Observation, list]:
    """What tells one set of weighted pairs from another."""
    digest = F.coalesce(F.sum(F.xxhash64("src", "dst", "w").cast("decimal(20,0)")), F.lit(0))
    return Observation(name), [F.count(F.lit(1)).alias("pairs"), digest.cast("string").alias("digest")]


def edge_content(edges: DataFrame, distinct: bool, seed: int = 0) -> dict:
    """Count and digest of the weighted pairs of ``edges``; equal edges give equal values."""
    _, measures = _content("content")
    return weighted_pairs(edges, distinct, seed).agg(*measures).first().asDict()


def _free_seed(ids: DataFrame) -> int:
    """The first seed with which no two ids have one key."""
    for seed in itertools.count():
        if ids.groupBy(_key(seed, "id", True)).count().where("count > 1").isEmpty():
            return seed


def text_keys(ids: DataFrame) -> Callable[[str], F.Column]:
    """Makes the long key of an id from a column's name; no two of the text ``ids (id)`` have one key."""
    seed = _free_seed(ids)
    return lambda column: _key(seed, column, True)


def prepare_graph(
    edges: DataFrame,
    *,
    distinct: bool = False,
    num_partitions: int | None = None,
    skew_threshold: int | None = None,
    folder: str | None = None,
) -> PreparedGraph:
    """Make ``edges(src, dst)`` ready for :func:`linkrank.pagerank`.

    Repeated rows count as weight unless ``distinct``.  The links go to a new folder, which
    :meth:`PreparedGraph.release` removes; with ``folder`` they are written there and stay.
    ``num_partitions`` sets the number of blocks.  ``skew_threshold`` is accepted for callers
    that set it; hubs need no threshold, since their links lie in the blocks of their targets.
    """
    spark = edges.sparkSession
    root = folder or new_run_dir(spark, "graph")
    ends = edges.select("src", "dst")
    ends.write.parquet(f"{root}/edges")
    ends = spark.read.schema(ends.schema).parquet(f"{root}/edges")
    encode = not isinstance(ends.schema["src"].dataType, T.IntegralType)
    ends.select(F.explode(F.array("src", "dst")).alias("id")).distinct().write.parquet(f"{root}/ids")
    ids = spark.read.parquet(f"{root}/ids")
    if not ids.where("id is null").isEmpty():
        raise ValueError("edges must not have null endpoints")
    seed = _free_seed(ids) if encode else 0

    seen, measures = _content("pairs")
    weighted_pairs(ends, distinct, seed).observe(seen, *measures).write.parquet(f"{root}/pairs")
    n_pairs = seen.get["pairs"]
    enough = min(spark.sparkContext.defaultParallelism, math.ceil(n_pairs / LEAST_PAIRS_A_BLOCK))
    blocks = num_partitions or max(1, enough, math.ceil(n_pairs / PAIRS_A_BLOCK))

    def block(key: str) -> F.Column:
        return F.pmod(F.hash(key), F.lit(blocks))

    def by_block(table: DataFrame):
        return table.repartitionById(blocks, F.col("block")).groupBy("block")

    members = ids.select(_key(seed, "id", encode).alias("key")).select(block("key").alias("block"), "key")
    pairs = spark.read.parquet(f"{root}/pairs").select(block("dst").alias("block"), block("src").alias("peer"), "src", "dst", "w")
    by_block(members).cogroup(by_block(pairs)).applyInArrow(_link_block, BLOCK_SCHEMA).write.parquet(f"{root}/links")
    wanted = spark.read.schema(BLOCK_SCHEMA).parquet(f"{root}/links").where("part <> 'links'")
    by_block(members).cogroup(by_block(wanted)).applyInArrow(_vertex_block, BLOCK_SCHEMA).write.parquet(f"{root}/vertices")
    content = seen.get | {"seed": seed, "blocks": blocks}
    graph = load_graph(spark, root, ends.schema["src"].dataType, content)
    if folder is None:
        graph.scratch = [f"{root}/{name}" for name in ("edges", "pairs", "links")]  # results still need the vertices
    return graph


def load_graph(spark, root: str, id_type: T.DataType, content: dict) -> PreparedGraph:
    """The graph that :func:`prepare_graph` wrote under ``root``."""
    links, vertices = (spark.read.schema(BLOCK_SCHEMA).parquet(f"{root}/{name}") for name in ("links", "vertices"))
    blocks, dictionary = content["blocks"], None
    if not isinstance(id_type, T.IntegralType):
        dictionary = spark.read.parquet(f"{root}/ids").select("id", _key(content["seed"], "id", True).alias("vid"))
    normal = links.where("part = 'links'").unionAll(vertices).repartitionById(blocks, F.col("block"))
    normal = normal.persist(StorageLevel.MEMORY_AND_DISK)
    normal.count()
    names = {"d": "keys", "a": "out_degree", "b": "out_pairs", "c": "in_pairs"}
    vertices = vertices.where("part = 'vertices'").select("block", *[F.col(c).alias(name) for c, name in names.items()])
    rows = vertices.select("keys", "out_degree", "out_pairs").mapInArrow(vertex_rows, "id long, out_degree long, out_pairs long")
    n, sources, n_edges = rows.agg(
        F.count(F.lit(1)), F.count_if(F.col("out_pairs") > 0), F.coalesce(F.sum("out_degree"), F.lit(0))
    ).first()
    return PreparedGraph(vertices, normal, blocks, n, sources, n - sources, n_edges, id_type, dictionary, content)
