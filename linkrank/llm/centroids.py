"""Cluster integer vectors around centroids, with exact sums and distances.

The nearest centroid is found by equal-average equal-variance search.  For vectors of
``k`` components with sums ``S`` and deviations ``V`` (the length of what is left after
taking away the mean), the squared distance is at least
``(S1 - S2)^2 / k + (V1 - V2)^2``.  Centroids are sorted by sum.  Each vector starts at
its own sum and looks outward: it stops once the sums alone rule out all that is left,
and skips a centroid that the deviations rule out.  The others are compared in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import stored

#: Scaled components beyond this bound count as the bound, so that squares fit in 64 bits.
LARGEST = 1 << 27


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row of the nearest centroid and its squared distance for every vector; ties: the smaller row."""
    n, k = vectors.shape
    order = np.argsort(centroids.sum(1), kind="stable")
    totals, own = centroids.sum(1)[order], vectors.sum(1)
    spread = lambda a, s: np.sqrt(np.square(a - s[:, None] / k).sum(1))
    deviations, own_deviation = spread(centroids[order], totals), spread(vectors, own)
    best, row = np.full(n, np.iinfo(np.int64).max), np.full(n, len(centroids))
    active, above = np.arange(n), np.searchsorted(totals, own)
    below = above - 1
    # Gaps beyond both ends of the sorted sums are endless.
    bounded = np.concatenate([totals.astype(float), [np.inf, -np.inf]])
    while len(active):
        up = bounded[above[active]] - own[active]
        down = own[active] - bounded[below[active]]
        goes_up, gap = up < down, np.minimum(up, down)
        # The bounds are floating-point numbers; the slack covers their rounding.
        limit = best[active] * (1 + 1e-9) + 1
        ahead = gap**2 / k <= limit
        active, goes_up, gap, limit = active[ahead], goes_up[ahead], gap[ahead], limit[ahead]
        place = np.where(goes_up, above[active], below[active])
        above[active[goes_up]] += 1
        below[active[~goes_up]] -= 1
        near = gap**2 / k + (own_deviation[active] - deviations[place]) ** 2 <= limit
        at, found = active[near], order[place[near]]
        apart = vectors[at] - centroids[found]
        distance = np.einsum("ij,ij->i", apart, apart)
        closer = (distance < best[at]) | ((distance == best[at]) & (found < row[at]))
        best[at[closer]], row[at[closer]] = distance[closer], found[closer]
        active = active[(above[active] < len(totals)) | (below[active] >= 0)]
    return row, best


def whole_vectors(vectors: DataFrame, id_column: str, column: str, size: int) -> DataFrame:
    """``id, values``: vectors with exactly ``size`` components, none of them null or non-finite."""
    values = F.col(column).cast("array<double>")
    unfit = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = F.when(F.size(values) == size, ~unfit)
    return vectors.where(F.coalesce(kept, F.lit(False))).select(F.col(id_column).alias("id"), values.alias("values"))


def _integers(values: pa.Array, size: int, scale: int) -> np.ndarray:
    """Rows of ``floor(scale * x)``."""
    flat = np.floor(pc.list_flatten(values).to_numpy(zero_copy_only=False) * scale)
    return np.clip(flat, -LARGEST, LARGEST).astype(np.int64).reshape(-1, size)


def _first_centroids(kept: DataFrame, count: int, seed: int, size: int, scale: int) -> np.ndarray:
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = kept.orderBy(draw, "values").limit(count).select("values").toArrow()
    return _integers(chosen["values"].combine_chunks(), size, scale)


def _moved(kept: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Every centroid at the floor of its vectors' mean; one without vectors stays."""
    clusters, size = centroids.shape

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Component 0 counts the vectors, the others add up their components.
        sums = np.zeros((clusters, size + 1), np.int64)
        for batch in batches:
            vectors = _integers(batch.column("values"), size, scale)
            row, _ = nearest_centroids(vectors, centroids)
            np.add.at(sums, row, np.column_stack([np.ones(len(row), np.int64), vectors]))
        row, part = np.nonzero(sums)
        columns = [pa.array(c.astype(np.int64)) for c in (row, part, sums[row, part])]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "part", "total"])

    partial = kept.select("values").mapInArrow(gather, "cluster long, part long, total long")
    moved, totals = centroids.copy(), np.zeros((clusters, size + 1), np.int64)
    for cluster, part, total in partial.groupBy("cluster", "part").agg(F.sum("total")).collect():
        totals[cluster, part] = total
    filled = totals[:, 0] > 0
    moved[filled] = totals[filled, 1:] // totals[filled, :1]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    column: str = "embedding",
    size: int = 64,
    scale: int = 256,
    clusters: int = 40,
    rounds: int = 5,
    seed: int = 0,
) -> tuple[DataFrame, np.ndarray]:
    """Assign every whole vector to one of ``clusters`` centroids; returns both.

    A vector takes part if it has ``size`` components, none null or non-finite; component
    ``x`` counts as the integer ``floor(scale * x)``, at most ``LARGEST`` either way.  The first
    centroids are vectors drawn by a seeded hash of their id.  In each round all vectors go
    to their nearest centroid, then each centroid to the floor of its vectors' mean.  A last
    assignment follows.  Every round reads the vectors again and brings one sum for each
    cluster and component to the driver.

    The table has ``id, cluster, distance`` (squared), a row for every row that takes part,
    repeated ones included.  Fewer vectors than ``clusters`` give fewer centroids, none an
    empty table.  Other columns are ignored.
    """
    kept = whole_vectors(vectors, id_column, column, size)
    centroids = _first_centroids(kept, clusters, seed, size, scale)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(kept, centroids, scale)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, distance = nearest_centroids(_integers(batch.column("values"), size, scale), centroids)
            columns = [batch.column("id"), pa.array(row.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    kind = kept.schema["id"].dataType.simpleString()
    return stored(kept.mapInArrow(assign, f"id {kind}, cluster int, distance long")), centroids
