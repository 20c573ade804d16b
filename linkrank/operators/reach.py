"""Reachability, strongly connected components and distances in directed graphs.

Everything here is built on one step: hand values on along edges until nothing changes.  Only vertices whose value just changed send it on, and each turn is written, so the
work of a turn follows the frontier and a lost executor costs one turn at most.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import distinct_edges, vertex_degrees, vertices
from linkrank.operators.indexing import with_global_index
from linkrank.session import num_partitions, repeat_step, stored

#: Binary logarithm of a sketch's registers; each takes a byte, and 2 ** 12 keep errors near 1.6 %.
SKETCH_BITS = 12


#: Vertices whose distances are followed at once, a bit each.
SAMPLE = 512
#: Standard error up to which sampled distances will do.
SAMPLE_ERROR = 0.018


def _by_start(edges: DataFrame, backward: bool = False) -> DataFrame:
    """``(_from, _to)``, kept in partitions and in order of ``_from``, so that each turn moves only what is sent."""
    start, end = ("dst", "src") if backward else ("src", "dst")
    along = edges.select(F.col(start).alias("_from"), F.col(end).alias("_to"))
    dealt = along.repartition(num_partitions(edges.sparkSession), "_from").sortWithinPartitions("_from")
    return dealt.persist(StorageLevel.MEMORY_AND_DISK)


def spread_smallest(values: DataFrame, edges: DataFrame, backward: bool = False) -> DataFrame:
    """``(id, value)``: the smallest value of all vertices from which a path leads to the vertex.

    ``backward`` follows the edges from target to source.  Ends of ``edges`` that have no row in
    ``values`` take no part.
    """
    along = _by_start(edges, backward)
    nothing = F.lit(None).cast(values.schema["value"].dataType)

    def hand_on(table: DataFrame, turn: int) -> DataFrame:
        sent = table.where("new").join(along, F.col("id") == F.col("_from")).select("_to", "value", nothing)
        rows = table.select("id", "value", F.col("value").alias("before")).unionAll(sent)
        after = rows.groupBy("id").agg(F.min("value").alias("value"), F.max("before").alias("before"))
        return after.where("before is not null").select("id", "value", (F.col("value") < F.col("before")).alias("new"))

    found = repeat_step(values.select("id", "value", F.lit(True).alias("new")), hand_on, "new").select("id", "value")
    along.unpersist()
    return found


def _numbered(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(id, name)`` of all vertices, and the distinct edges between different ones by these ids.

    Ids start at 0, and vertices with many links both ways, which are most likely in the core, come first.
    """
    pairs = stored(distinct_edges(edges).where("src <> dst"))
    loops = edges.where("src = dst").select("src", "dst")
    degrees = vertex_degrees(pairs.unionByName(loops)).withColumnRenamed("id", "name")
    likely = F.least("in_degree", "out_degree").desc()
    nodes = stored(with_global_index(degrees, [likely, F.col("name")], "id").select("id", "name"))
    sources, targets = (nodes.select(F.col("id").alias(f"_{e}"), F.col("name").alias(e)) for e in ("src", "dst"))
    numbered = pairs.join(sources, "src").join(targets, "dst").select(F.col("_src").alias("src"), F.col("_dst").alias("dst"))
    return nodes, numbered.persist(StorageLevel.MEMORY_AND_DISK)


def _follow(start: DataFrame, edges: DataFrame, merge: str, size: str, sums: dict[str, str]) -> DataFrame:
    """``(id, *sums)``: sums over the distances at which sets of vertices reach each vertex.

    ``start`` has ``id`` and columns that describe a set of vertices.  ``merge`` unites such a
    column over rows, and ``size`` counts the set.  A turn merges the sets of its sources into
    every vertex, so a set's growth ``grown`` is the number of vertices at the distance ``turn``.
    Each of ``sums`` adds up an expression of these two.  Only sets that grew are sent on.
    """
    along, parts = _by_start(edges), [c for c in start.columns if c != "id"]

    def widen(table: DataFrame, turn: int) -> DataFrame:
        sent = table.where("new").join(along, F.col("id") == F.col("_from"))
        nothing = [F.lit(None).cast(t) for t in ("long", *["double"] * len(sums))]
        rows = table.select("id", *parts, "n", *sums).unionAll(sent.select("_to", *parts, *nothing))
        united = [F.expr(merge.format(c)).alias(c) for c in parts]
        merged = rows.groupBy("id").agg(*united, F.max("n").alias("before"), *[F.max(c).alias(c) for c in sums])
        counted = merged.withColumn("n", F.greatest("before", F.expr(size)))
        counted = counted.withColumns({"grown": F.col("n") - F.col("before"), "turn": F.lit(turn)})
        added = [(F.col(c) + F.expr(value)).alias(c) for c, value in sums.items()]
        return counted.select("id", *parts, "n", *added, (F.col("grown") > 0).alias("new"))

    first = start.select("id", *parts, F.expr(size).cast("long").alias("n"), *[F.lit(0.0).alias(c) for c in sums], F.lit(True).alias("new"))
    found = repeat_step(first.withColumn("new", F.col("n") > 0), widen, "new").select("id", *sums)
    along.unpersist()
    return found


def _sketched_centrality(edges: DataFrame) -> DataFrame:
    """``(id, centrality)`` from a sketch of the set that reaches each vertex.

    The sketches are exact for small sets and off by some 2 % for large ones.  Small sets have
    small sketches, so this suits graphs in which few vertices reach a vertex.
    """
    start = vertices(edges).groupBy("id").agg(F.expr(f"hll_sketch_agg(id, {SKETCH_BITS})").alias("sketch"))
    return _follow(start, edges, "hll_union_agg({})", "hll_sketch_estimate(sketch)", {"centrality": "grown / turn"})


def _sampled_centrality(leading: DataFrame, reached: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, centrality)`` of the vertices ``reached (id)``, each of which all of ``leading (id)`` reach.

    Only distances from ``leading`` count.  The vertices that link to a vertex are counted; the
    mean over the others comes from a sample, which grows until its standard error is small for
    every vertex or nothing is left out.
    """
    order = stored(with_global_index(leading, [F.xxhash64("id"), F.col("id")], "place"))
    count, taken, error = order.count(), 0, 1.0
    direct = edges.join(leading.select(F.col("id").alias("src")), "src", "left_semi").groupBy(F.col("dst").alias("id")).count()
    known = reached.join(direct, "id", "left").join(leading.withColumn("own", F.lit(1)), "id", "left")
    known = stored(known.select("id", F.coalesce("count", F.lit(0)).alias("direct"), F.coalesce("own", F.lit(0)).alias("own")))
    sums = {"n": "if(turn > 1, grown, 0)", "mean": "if(turn > 1, grown / turn, 0)", "square": "if(turn > 1, grown / turn / turn, 0)"}
    sums = {f"far_{name}": value for name, value in sums.items()}
    total = None
    while taken < count and error > SAMPLE_ERROR:
        bit, names = F.col("place") - taken, [f"mark_{k}" for k in range(SAMPLE // 64)]
        chosen = order.where((bit >= 0) & (bit < SAMPLE)).select("id", bit.alias("bit"))
        marks = [F.expr(f"if(bit div 64 = {k}, shiftleft(1L, cast(bit % 64 as int)), 0L)") for k in range(SAMPLE // 64)]
        ends = edges.select(F.col("dst").alias("id")).union(leading).distinct()
        start = ends.join(chosen, "id", "left").select("id", *[m.alias(c) for m, c in zip(marks, names)])
        found = _follow(start, edges, "bit_or({})", " + ".join(f"bit_count({c})" for c in names), sums)
        total = found if total is None else total.unionAll(found).groupBy("id").agg(*[F.sum(c).alias(c) for c in sums])
        taken += SAMPLE
        seen, others = F.nullif("far_n", F.lit(0.0)), count - F.col("direct") - F.col("own")
        mean = F.col("far_mean") / seen
        # Where the sample has only vertices that link to this one, the others can't be nearer than 2.
        far = F.when(others > 0, others * F.coalesce(mean, F.lit(0.5))).otherwise(0.0)
        result = known.join(total, "id").withColumn("centrality", F.col("direct") + far)
        spread = F.sqrt(F.greatest(F.col("far_square") / seen - mean * mean, F.lit(0.0)) / seen)
        result = stored(result.select("id", "centrality", (others * spread / F.nullif("centrality", F.lit(0.0))).alias("error")))
        error = result.agg(F.max("error")).first()[0] or 0.0
    return result.select("id", "centrality")


def harmonic_centrality(edges: DataFrame) -> DataFrame:
    """``(id, centrality)``: the sum of 1 / distance over all vertices that lead to the vertex.

    Take a vertex in the core of the graph.  All vertices that lead to it also lead to all that it
    reaches, so a sample of them tells the mean distance.  Other paths keep to the vertices that
    don't lead to it, or to those that it doesn't reach.  These parts have few edges, and small
    sets of vertices that reach one another.
    """
    nodes, numbered = _numbered(edges)
    if nodes.isEmpty():
        return nodes.select(F.col("name").alias("id"), F.lit(0.0).alias("centrality"))
    hub = nodes.select("id", (F.col("id") != 0).cast("int").alias("value"))
    reached, leading = (stored(spread_smallest(hub, numbered, backward)) for backward in (False, True))

    def within(side: DataFrame) -> DataFrame:
        """The edges between vertices that aren't on this side of the hub."""
        off = side.where("value = 1").select(F.col("id").alias("_v"))
        return numbered.join(off, F.col("src") == F.col("_v"), "left_semi").join(off, F.col("dst") == F.col("_v"), "left_semi")

    inside = [side.where("value = 0").select("id") for side in (leading, reached)]
    sampled = _sampled_centrality(*inside, numbered)
    behind = _sketched_centrality(stored(within(leading))).join(inside[1], "id", "left_semi")
    before = _sketched_centrality(stored(within(reached)))
    parts = sampled.unionAll(behind).unionAll(before).groupBy("id").agg(F.sum("centrality").alias("centrality"))
    found = stored(nodes.join(parts, "id", "left").select(F.col("name").alias("id"), F.coalesce("centrality", F.lit(0.0)).alias("centrality")))
    numbered.unpersist()
    return found


def _without_ends(edges: DataFrame) -> DataFrame:
    """Leave out edges at vertices that nothing leads to or that lead nowhere, while many go.

    Such a vertex is a component of its own.  A long chain loses one edge a turn, so the turns
    end once less than a tenth goes; what is left does no harm.
    """
    n = edges.count()
    while n:
        both = edges.select(F.col("src").alias("_v")).intersect(edges.select("dst"))
        kept = stored(edges.join(both, F.col("src") == F.col("_v"), "left_semi").join(both, F.col("dst") == F.col("_v"), "left_semi"))
        before, n, edges = n, kept.count(), kept
        if n > 0.9 * before:
            break
    return edges


def _largest_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``id`` of the members of the largest strongly connected component.

    ``nodes (id, name)`` are numbered so that the vertices most likely in the core come first.
    Every vertex gets the smallest number that leads to it as its color.  A component has one
    color, and the vertices that lead back to the vertex of that number within the color are
    that vertex's component.  Those are taken out, and the search goes on in the rest while a
    larger component could hide there.
    """
    first = nodes.orderBy("name").limit(1).select("id", "name").first()
    size, name, members = 1, first["name"], nodes.where(F.col("id") == first["id"]).select("id")
    left = _without_ends(edges)
    while not left.isEmpty():
        ids = left.select(F.col("src").alias("id")).union(left.select("dst")).distinct()
        color = spread_smallest(ids.withColumn("value", F.col("id")), left).withColumnRenamed("value", "color")
        ends = [color.select(F.col("id").alias(e), F.col("color").alias(f"{e}_color")) for e in ("src", "dst")]
        within = stored(left.join(ends[0], "src").join(ends[1], "dst").where("src_color = dst_color").select("src", "dst"))
        back = spread_smallest(color.select("id", (F.col("id") != F.col("color")).cast("int").alias("value")), within, backward=True)
        split = stored(color.join(back, "id"))
        found = split.where("value = 0").join(nodes, "id").groupBy("color")
        best = found.agg(F.count(F.lit(1)).alias("n"), F.min("name").alias("name")).orderBy(F.desc("n"), "name").first()
        if (-best["n"], best["name"]) < (-size, name):
            size, name = best["n"], best["name"]
            members = split.where((F.col("value") == 0) & (F.col("color") == best["color"])).select("id")
        rest = split.where("value = 1")
        hidden = rest.groupBy("color").count().agg(F.max("count")).first()[0] or 0
        if hidden < size:
            break
        rest = rest.select(F.col("id").alias("_v"))
        left = within.join(rest, F.col("src") == F.col("_v"), "left_semi").join(rest, F.col("dst") == F.col("_v"), "left_semi")
        left = _without_ends(left)
    return members


def bow_tie(edges: DataFrame) -> DataFrame:
    """``(id, part)`` for every vertex of ``edges(src, dst)``.

    ``core`` is the largest set of vertices that all reach one another (of equally large sets
    the one with the smallest id), ``in`` are the others that reach it, ``out`` the others that
    it reaches, and ``other`` is the rest.  Repeated edges and self-loops don't matter.
    """
    nodes, numbered = _numbered(edges)
    if nodes.isEmpty():
        return nodes.select(F.col("name").alias("id"), F.lit("other").alias("part"))
    core = _largest_component(nodes, numbered).withColumn("value", F.lit(0))
    marked = stored(nodes.join(core, "id", "left").select("id", "name", F.coalesce("value", F.lit(1)).alias("value")))
    reached = spread_smallest(marked, numbered).withColumnRenamed("value", "reached")
    reaches = spread_smallest(marked, numbered, backward=True).withColumnRenamed("value", "reaches")
    numbered.unpersist()
    part = (
        F.when(F.col("value") == 0, "core")
        .when(F.col("reaches") == 0, "in")
        .when(F.col("reached") == 0, "out")
        .otherwise("other")
    )
    return marked.join(reached, "id").join(reaches, "id").select(F.col("name").alias("id"), part.alias("part"))
