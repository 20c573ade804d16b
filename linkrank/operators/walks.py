"""PageRank estimated by random surfer walks (Monte Carlo, complete path).

Every vertex starts ``walks`` surfers.  At each step a surfer stops with
chance ``1 − β`` and at a dead end; otherwise it follows one of its vertex's
out-edge rows, chosen uniformly.  A vertex's rank estimate is its share of
all visits.  With the walks restarted uniformly this estimates the ranks of
the redistributing rule; the error shrinks like ``1/sqrt(walks)``.

All draws are hashes of (seed, surfer, step), so a rerun gives the same
walks whatever the partitioning.  Edge rows are numbered in ``(src, dst)``
order, so a source's edges have successive numbers and a surfer picks one
by its number.  A surfer is a row of a few numbers, whatever the ids are, and
a hub's surfers are spread over its edges instead of meeting in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.operators.indexing import with_global_index
from linkrank.session import new_run_dir, stored

_UNIT = float(2**53)


def _uniform(seed: int, *cols) -> F.Column:
    """A draw in [0, 1) from a 64-bit hash of the seed and the columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(2**53)).cast("double") / F.lit(_UNIT)


def _places(numbered: DataFrame) -> DataFrame:
    """``(id, first, out_degree, no)``: the first of a vertex's edge numbers, and a number for itself."""
    source = F.struct(F.col("src").alias("id"), F.col("edge").alias("edge"))
    target = F.struct(F.col("dst").alias("id"), F.lit(None).cast("bigint").alias("edge"))
    ends = numbered.select(F.explode(F.array(source, target)).alias("e")).select("e.*")
    places = ends.groupBy("id").agg(F.min("edge").alias("first"), F.count("edge").alias("out_degree"))
    return stored(places.withColumn("no", F.monotonically_increasing_id()))


def monte_carlo_ranks(
    edges: DataFrame, walks: int = 16, damping: float = 0.85, seed: int = 42
) -> DataFrame:
    """``(id, rank, visits)`` from ``walks`` surfers per vertex.

    The loop runs until every surfer has stopped; a walk is longer than ``t``
    steps with chance ``β^t``, so the step count grows only with the log of
    the number of surfers.
    """
    spark, root = edges.sparkSession, new_run_dir(edges.sparkSession, "walks")
    numbered = stored(with_global_index(edges.select("src", "dst"), [F.col("src"), F.col("dst")], "edge"))
    places = _places(numbered)
    ahead = stored(numbered.join(places, F.col("dst") == F.col("id")).select("edge", "no", "first", "out_degree"))
    start = places.withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(walks - 1))))
    moved = start.select(F.xxhash64(F.lit(seed), "id", "j").alias("surfer"), "no", "first", "out_degree")
    step, left = 0, 1
    while left:
        seen = Observation()
        moved.observe(seen, F.count(F.lit(1)).alias("left")).write.parquet(f"{root}/step={step}")
        alive, left = spark.read.schema(moved.schema).parquet(f"{root}/step={step}"), seen.get["left"]
        step += 1
        go_on = _uniform(seed, F.col("surfer"), F.lit(step), F.lit(0)) < F.lit(damping)
        chosen = F.floor(_uniform(seed, F.col("surfer"), F.lit(step), F.lit(1)) * F.col("out_degree")).cast("bigint")
        moving = alive.where(go_on & (F.col("out_degree") > 0)).select("surfer", (F.col("first") + chosen).alias("edge"))
        moved = moving.join(ahead, "edge").select("surfer", "no", "first", "out_degree")
    visits = spark.read.schema(moved.schema).parquet(root).groupBy("no").agg(F.count(F.lit(1)).alias("visits"))
    visits = stored(visits.join(places, "no").select("id", "visits"))
    total = visits.agg(F.sum("visits")).first()[0] or 1
    return visits.select("id", (F.col("visits") / F.lit(float(total))).alias("rank"), "visits")
