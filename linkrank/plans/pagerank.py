"""PageRank by power iteration on Spark DataFrames.

With ``d(u)`` the out-degree (edge rows, so repeated edges weigh more unless
``distinct=True``), ``M`` the vertex count (or a larger declared ``num_nodes``)
and ``β`` the damping factor, one synchronous update is::

    inflow(v) = Σ r(u) / d(u)   over edge rows u → v
    S         = β · Σ inflow(v)  (= β · rank held by vertices with out-edges)
    r'(v)     = β · inflow(v) + c,  c = (1 − S) / M   ('redistribute')
                                     c = (1 − β) / M   ('drop': dead-end mass is lost)
    δ         = Σ |r'(v) − r(v)|   (plus (M − n)·|c − c_prev| for unnamed vertices)

With ``restart`` shares ``t(v)`` that sum to one, ``c · M · t(v)`` takes the place of ``c``:
the surfer goes back to chosen vertices instead of to any.

How an update runs:

* The vertices lie in blocks (:mod:`linkrank.plans.prepared`).  Each block sends the shares of
  its vertices to the blocks that have links from them, each share once and without its id; the
  links themselves stay where they are.
* Each block then adds up what its links bring.  Sums run over arrays inside the tasks.
* Several runs over one graph share each update: a block carries one array of ranks for each
  run, and a run that meets its stop rule drops out.  Runs that differ only in when they stop
  pass through the same ranks, so they share one.
* Runs that differ only in damping and start evenly follow one walk: their changes in update ``k``
  are in proportion to ``β**k``.  So only the run with the largest ``β`` sends shares, and the
  others take their changes from its own.
* Blocks also tell one another how much rank their sources hold, and by how much their ranks
  changed.  So each block finds ``S`` and the stop rule for itself, and several updates make one
  turn, a single action with one shuffle an update.  Once a run ends, the rest of its turn is idle.
* The rank table of every turn is written, which cuts the lineage and survives the loss of
  executors.  A turn has one update at first, later more; with ``state_dir`` always one.
"""

from __future__ import annotations

from copy import copy
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.plans.prepared import PreparedGraph, block_rows, numbers, prepare_graph, vertex_rows
from linkrank.plans.rank_store import ResumableStore, RunStore
from linkrank.session import stored

DEFAULT_TOLERANCE = 1e-6

TRACE_SCHEMA = T.StructType(
    [
        T.StructField("iteration", T.IntegerType(), False),
        T.StructField("l1", T.DoubleType(), False),
        T.StructField("retained", T.DoubleType(), False),
        T.StructField("dead_end_mass", T.DoubleType(), False),
        T.StructField("total", T.DoubleType(), False),
    ]
)


#: What each block reports of a run's update.
MEASURES = ("l1", "source_mass", "dead_end_mass", "total")


@dataclass
class PageRankResult:
    """Outcome of a ranking run.

    ``ranks`` is ``(id, rank)``; ``trace`` has one row per update
    ``(iteration, l1, retained, dead_end_mass, total)``; ``iterations`` is the
    number of updates applied and ``converged`` whether the tolerance was met
    (always true for a fixed update count).  ``vertex_table`` adds the degrees to the ranks:
    ``out_degree`` counts edge rows, ``in_degree`` distinct sources.
    """

    ranks: DataFrame
    trace: DataFrame
    iterations: int
    converged: bool
    num_vertices: int
    num_dead_ends: int
    vertex_table: DataFrame
    steps: list[dict]  # the rows of ``trace``


@dataclass
class RankRun:
    """Settings of one ranking run; see :func:`pagerank`."""

    damping: float = 0.85
    tolerance: float | None = None
    iterations: int | None = None
    max_iterations: int = 200
    dead_ends: str = "redistribute"
    distinct: bool = False
    num_nodes: int | None = None
    initial_ranks: DataFrame | None = None
    restart: DataFrame | None = None

    def __post_init__(self):
        if self.damping is None or not (0.0 <= self.damping <= 1.0):
            raise ValueError("damping must be between 0 and 1")
        if self.tolerance is not None and self.iterations is not None:
            raise ValueError("give either tolerance or iterations, not both")
        if self.tolerance is None and self.iterations is None:
            self.tolerance = DEFAULT_TOLERANCE
        if self.tolerance is not None and not (0.0 < self.tolerance < 1.0):
            raise ValueError("tolerance must be strictly between 0 and 1")
        if self.iterations is not None and self.iterations < 0:
            raise ValueError("iterations must be at least 0")
        if self.max_iterations is None or self.max_iterations < 1:
            raise ValueError("max_iterations must be at least 1")
        if self.dead_ends not in ("redistribute", "drop"):
            raise ValueError("dead_ends must be 'redistribute' or 'drop'")
        if self.restart is not None and self.num_nodes is not None:
            raise ValueError("restart shares leave nothing for unnamed vertices; give restart or num_nodes")

    def path(self) -> tuple:
        """Runs with equal paths have equal ranks after every update; only their ends differ."""
        return self.damping, self.dead_ends, self.distinct, self.num_nodes, id(self.initial_ranks), id(self.restart)

    def is_done(self, steps: list[dict]) -> bool:
        """Whether the stop rule holds after ``steps``."""
        if self.iterations is not None:
            return len(steps) >= self.iterations
        return bool(steps) and (steps[-1]["l1"] <= self.tolerance or len(steps) >= self.max_iterations)


@dataclass(frozen=True)
class _Course:
    """What the tasks need to know of a run: its rule, and how it stands when a turn begins."""

    number: int
    distinct: bool
    damping: float
    dead_ends: str
    has_restart: bool
    nodes: int
    unnamed: int  # vertices without edges among the nodes
    source_mass: float
    base: float
    walk: int  # courses on one walk differ only in damping
    tolerance: float = -1.0  # a change up to this ends a run; none does if negative
    updates: int = 0  # that it has behind it

    def columns(self) -> list[str]:
        return [f"rank_{self.number}"] + ([f"restart_{self.number}"] if self.has_restart else [])

    def next_base(self) -> tuple[float, float]:
        """Rank that the next update retains, and what it then gives to every vertex."""
        retained = self.damping * self.source_mass
        free = 1.0 - (retained if self.dead_ends == "redistribute" else self.damping)
        return retained, free if self.has_restart else free / self.nodes

    def after(self, measured: np.ndarray) -> tuple[_Course, dict]:
        """How the run stands after an update with these ``MEASURES``, and the update's record."""
        retained, base = self.next_base()
        step = dict(zip(MEASURES, map(float, measured))) | {"retained": retained, "base": base}
        step["l1"] += self.unnamed * abs(base - self.base)
        return replace(self, source_mass=step["source_mass"], base=base, updates=self.updates + 1), step


def _leaders(courses: list[_Course]) -> dict[int, _Course]:
    """The course of each walk that sends shares, which is the one with the largest damping."""
    return {course.walk: course for course in sorted(courses, key=lambda c: c.damping)}


class _Progress:
    """Runs on their common way: their course, what they measured so far, and their current table."""

    def __init__(self, number: int, run: RankRun, graph: PreparedGraph, source_mass: float, walk: int = 0):
        self.number, self.run = number, run
        self.ended: dict[int, _Progress] = {}  # by place among all runs: how things stood at that run's end
        self.steps: list[dict] = []
        nodes = run.num_nodes or graph.n
        rule = run.distinct, float(run.damping), run.dead_ends, run.restart is not None
        self.course = _Course(number, *rule, nodes, nodes - graph.n, source_mass, 1.0 / nodes, walk)
        self.table = None

    def end_runs(self, runs: dict[int, RankRun]) -> bool:
        """Note which of ``runs``, given by place, end here, and tell whether any does."""
        ending = [at for at, run in runs.items() if at not in self.ended and run.is_done(self.steps)]
        for at in ending:
            end = self.ended[at] = copy(self)
            end.run, end.steps = runs[at], list(self.steps)
        return bool(ending)

    def look_ahead(self, runs: dict[int, RankRun]) -> int:
        """Let the course end with the first of ``runs`` to end; returns how many updates it may take at most."""
        going = [run for at, run in runs.items() if at not in self.ended]
        self.course = replace(self.course, tolerance=max(run.tolerance or -1.0 for run in going))
        return min(run.max_iterations if run.iterations is None else run.iterations for run in going) - len(self.steps)

    def advance(self, measured: np.ndarray) -> None:
        self.course, step = self.course.after(measured)
        self.steps.append(step | {"iteration": len(self.steps) + 1})


_ARROW_TYPES = {"int": pa.int32(), "boolean": pa.bool_(), "double": pa.float64(), "binary": pa.binary()}
#: The row with a block's own ranks has ``peer`` -1.
_MESSAGE = {"block": "int", "peer": "int", "shares": "binary", "measured": "binary"}


def _arrow(columns: dict[str, str]) -> pa.Schema:
    return pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in columns.items()])


def _ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def _messages(block: pa.Table, own: dict, courses: list[_Course], finished: bytes, measured: dict[int, bytes]) -> pa.Table:
    """What a block sends: along each route the shares of its sources, and to itself its ranks.

    With its ranks it keeps the measures of the turn's ``finished`` updates.  What it ``measured``
    in the latest one goes to all blocks, given by number.
    """
    parts, number = block["part"].to_pylist(), block["block"][0].as_py()
    at = parts.index("vertices")
    degrees = {False: numbers(block["a"][at]), True: numbers(block["b"][at])}
    shares = np.stack([own[f"rank_{c.number}"] / np.maximum(degrees[c.distinct], 1) for c in _leaders(courses).values()])
    routes = zip(parts, block["peer"].to_pylist(), block["a"])
    sent = dict.fromkeys(measured) | {peer: shares[:, numbers(place, np.int32)] for part, peer, place in routes if part == "route"}
    rows = [(peer, number, share, measured.get(peer)) for peer, share in sent.items()]
    return block_rows([(number, -1, np.concatenate(list(own.values())), finished), *rows], _arrow(_MESSAGE))


def _send(block: pa.Table, ranks: pa.Table, courses: list[_Course]) -> pa.Table:
    """The messages of a block at the start of a turn."""
    own = {name: numbers(ranks[name][0], np.float64) for course in courses for name in course.columns()}
    return _messages(block, own, courses, b"", {})


def _inflow(block: pa.Table, shares: list[pa.Scalar], courses: list[_Course], n: int) -> np.ndarray:
    """What the links bring to each of a block's ``n`` vertices, for every run that sends shares."""
    inflow = np.zeros((len(courses), n))
    if shares:
        shares = np.concatenate([numbers(s, np.float64).reshape(len(courses), -1) for s in shares], axis=1)
    for part, slot, place, weight in zip(block["part"].to_pylist(), block["a"], block["b"], block["c"]):
        if part == "links":
            slot, place = numbers(slot, np.int32), numbers(place, np.int32)
            for i, course in enumerate(courses):
                share = shares[i][slot]
                if weight.is_valid and not course.distinct:
                    share *= numbers(weight, np.float64)
                inflow[i] += np.bincount(place, share, n)
    return inflow


def _receive(block: pa.Table, sent: pa.Table, courses: list[_Course], blocks: int, left: int) -> pa.Table:
    """The next ranks of a block from the messages that it was sent.

    They go out as messages again while updates are ``left`` in the turn, and then as a row of the
    rank table.  If a run ended with the update before, the ranks stay as they are.
    """
    if not block.num_rows:  # a number without vertices
        return _arrow(_MESSAGE if left else _rank_columns(courses)).empty_table()
    (_, own, finished), *others = sorted(zip(sent["peer"].to_pylist(), sent["shares"], sent["measured"]), key=lambda m: m[0])
    names = [name for course in courses for name in course.columns()]
    own, finished = dict(zip(names, numbers(own, np.float64).reshape(len(names), -1))), finished.as_py()
    if latest := [numbers(m, np.float64) for _, _, m in others if m.is_valid]:
        # All blocks add up the same numbers in the same order, so they agree on what follows.
        finished += np.sum(latest, axis=0).tobytes()
    ended = False
    for measured in np.frombuffer(finished).reshape(-1, len(courses), len(MEASURES)):
        courses, steps = zip(*[course.after(seen) for course, seen in zip(courses, measured)])
        ended = any(step["l1"] <= course.tolerance for course, step in zip(courses, steps))
    number, measured = block["block"][0].as_py(), np.full((len(courses), len(MEASURES)), np.nan)
    if not ended:
        is_source = numbers(block["b"][block["part"].to_pylist().index("vertices")]) > 0
        leaders, changes = _leaders(courses), {}
        inflow = _inflow(block, [shares for _, shares, _ in others if shares.is_valid], [*leaders.values()], len(is_source))
        for course, brought in zip(leaders.values(), inflow):
            restart, (_, base) = own.get(f"restart_{course.number}"), course.next_base()
            rank = course.damping * brought + (base if restart is None else base * restart)
            changes[course.walk] = rank, rank - own[f"rank_{course.number}"]
        for i, course in enumerate(courses):
            before, leader, (rank, change) = own[f"rank_{course.number}"], leaders[course.walk], changes[course.walk]
            if course is not leader:
                rank = before + (course.damping / leader.damping) ** (course.updates + 1) * change
            measured[i] = np.abs(rank - before).sum(), rank[is_source].sum(), rank[~is_source].sum(), rank.sum()
            own[f"rank_{course.number}"] = rank
    if not left:
        return block_rows([(number, *own.values(), finished, ended, *measured.ravel().tolist())], _arrow(_rank_columns(courses)))
    if ended:
        return block_rows([(number, -1, np.concatenate(list(own.values())), finished)], _arrow(_MESSAGE))
    return _messages(block, own, courses, finished, dict.fromkeys(range(blocks), measured.tobytes()))


def _measure_names(courses: list[_Course]) -> list[str]:
    return [f"{name}_{course.number}" for course in courses for name in MEASURES]


def _rank_columns(courses: list[_Course]) -> dict[str, str]:
    """A row of the rank table with what its block knows of the turn's updates."""
    ranks = {name: "binary" for course in courses for name in course.columns()}
    return {"block": "int"} | ranks | {"finished": "binary", "ended": "boolean"} | dict.fromkeys(_measure_names(courses), "double")


def _by_block(graph: PreparedGraph, table: DataFrame):
    return table.repartitionById(graph.blocks, F.col("block")).groupBy("block")


def _begin(graph: PreparedGraph, ranks: DataFrame, active: list[_Progress]) -> DataFrame:
    """The messages that start a turn."""
    courses = [state.course for state in active]
    columns = [name for course in courses for name in course.columns()]
    held = graph.normal.where(F.col("part").isin("vertices", "route")).groupBy("block")
    sent = held.cogroup(_by_block(graph, ranks.select("block", *columns)))
    return sent.applyInArrow(partial(_send, courses=courses), _ddl(_MESSAGE))


def _update(graph: PreparedGraph, sent: DataFrame, active: list[_Progress], left: int) -> DataFrame:
    """One update of all active runs: the next messages, or the rank table if no update is ``left`` in the turn."""
    courses = [state.course for state in active]
    held = graph.normal if left else graph.normal.where(F.col("part").isin("vertices", "links"))
    step = partial(_receive, courses=courses, blocks=graph.blocks, left=left)
    schema = _ddl(_MESSAGE if left else _rank_columns(courses))
    return held.groupBy("block").cogroup(_by_block(graph, sent)).applyInArrow(step, schema)


def _take_turn(graph: PreparedGraph, ranks: DataFrame, active: list[_Progress], updates: int, store: RunStore) -> DataFrame:
    """Carry out up to ``updates`` updates in one action and note what they measured; returns the written ranks."""
    courses = [state.course for state in active]
    table = _begin(graph, ranks, active)
    for left in reversed(range(updates)):
        table = _update(graph, table, active, left)
    names, seen = _measure_names(courses), Observation()
    known = [F.max("finished").alias("finished"), F.max("ended").alias("ended")]
    table = table.observe(seen, *known, *[F.sum(name).alias(name) for name in names])
    ranks = store.save(table.drop("finished", "ended", *names))
    measured = np.frombuffer(bytes(seen.get["finished"]))
    if not seen.get["ended"]:
        measured = np.append(measured, [seen.get[name] for name in names])
    for step in measured.reshape(-1, len(active), len(MEASURES)):
        for state, values in zip(active, step):
            state.advance(values)
    for state in active:
        state.table = ranks
    return ranks


def _given(graph: PreparedGraph, start: DataFrame, values: DataFrame, name: str, missing: float) -> tuple[DataFrame, float]:
    """Add ``values (id, rank)``, scaled to sum to one, and the part of it that sources hold."""
    known = graph.encode(values.select("id", F.col("rank").cast("double").alias(name)))
    filled = F.coalesce(F.when(~F.isnan(name), F.col(name)), F.lit(missing))
    start = stored(start.join(known, "id", "left").withColumn(name, filled))
    total, held = start.agg(F.sum(name), F.sum(F.when(F.col("out_pairs") > 0, F.col(name)))).first()
    scale = 1.0 / total if total else 1.0
    return start.withColumn(name, F.col(name) * F.lit(scale)), (held or 0.0) * scale


def _in_key_order(rows: pa.Table) -> pa.Table:
    """One row for a block's rows, with each column as an array in order of the ids."""
    rows = rows.sort_by("id")
    columns = [name for name in rows.column_names if name not in ("block", "id")]
    schema = pa.schema([("block", pa.int32()), *[(name, pa.binary()) for name in columns]])
    return block_rows([(rows["block"][0].as_py(), *[rows[name].to_numpy() for name in columns])], schema)


def _start(graph: PreparedGraph, runs: list[RankRun]) -> tuple[DataFrame, list[_Progress]]:
    """The starting ranks of every run in one table."""
    arrays = graph.vertices.select("keys", "out_pairs")
    table, states, walks = arrays.mapInArrow(vertex_rows, "id long, out_pairs long"), [], {}
    for k, run in enumerate(runs):
        if run.num_nodes is not None and run.num_nodes < graph.n:
            raise ValueError(f"num_nodes={run.num_nodes} is below the {graph.n} vertices of the graph")
        nodes = run.num_nodes or graph.n
        mass = graph.n_sources / nodes
        if run.restart is not None:
            table, mass = _given(graph, table, run.restart, f"restart_{k}", 0.0)
        if run.initial_ranks is not None:
            table, mass = _given(graph, table, run.initial_ranks, f"rank_{k}", 1.0 / nodes)
        else:
            first = F.lit(1.0 / nodes) if run.restart is None else F.col(f"restart_{k}")
            table = table.withColumn(f"rank_{k}", first)
        # Only a run that starts where its free rank goes is on a walk with others.
        walk = run.path()[1:] if run.initial_ranks is None else k
        states.append(_Progress(k, run, graph, mass, walks.setdefault(walk, len(walks))))
    columns = [c for c in table.columns if c not in ("id", "out_pairs")]
    block = F.pmod(F.hash("id"), F.lit(graph.blocks)).alias("block")
    dealt = table.select(block, "id", *columns).repartitionById(graph.blocks, F.col("block"))
    table = stored(dealt.groupBy("block").applyInArrow(_in_key_order, ", ".join(["block int", *[f"{c} binary" for c in columns]])))
    for state in states:
        state.table = table
    return table, states


def _result(graph: PreparedGraph, state: _Progress) -> PageRankResult:
    spark, run, steps = graph.vertices.sparkSession, state.run, state.steps
    arrays = graph.vertices.select("block", "keys", "out_degree", F.col("in_pairs").alias("in_degree"))
    arrays = arrays.join(state.table.select("block", F.col(f"rank_{state.number}").alias("rank")), "block")
    table = arrays.select("keys", "rank", "out_degree", "in_degree").mapInArrow(
        vertex_rows, "id long, rank double, out_degree long, in_degree long"
    )
    rows = [tuple(step[f.name] for f in TRACE_SCHEMA) for step in steps]
    return PageRankResult(
        ranks=graph.decode(table.select("id", "rank")),
        trace=spark.createDataFrame(rows, TRACE_SCHEMA),
        iterations=len(steps),
        converged=run.iterations is not None or not steps or steps[-1]["l1"] <= run.tolerance,
        num_vertices=graph.n,
        num_dead_ends=graph.n_dead_ends,
        vertex_table=graph.decode(table),
        steps=steps,
    )


def rank_together(graph: PreparedGraph, runs: list[RankRun], store: RunStore | None = None) -> list[PageRankResult]:
    """Carry out several runs over one graph; each gives the ranks that it would give alone."""
    if not graph.n:
        columns = ["block int", *[f"rank_{k} binary" for k in range(len(runs))]]
        empty = graph.vertices.sparkSession.createDataFrame([], ", ".join(columns))
        states = [_Progress(k, run, replace(graph, n=1), 0.0) for k, run in enumerate(runs)]
        for state in states:
            state.table = empty
        return [_result(graph, state) for state in states]
    store = store or RunStore(graph.vertices.sparkSession)
    paths: dict[tuple, dict[int, RankRun]] = {}
    for at, run in enumerate(runs):
        paths.setdefault(run.path(), {})[at] = run
    groups = list(paths.values())
    ranks, states = _start(graph, [next(iter(group.values())) for group in groups])
    if found := store.resume(runs):
        states[0].steps, ranks = found
        states[0].table, last = ranks, states[0].steps[-1]
        states[0].course = replace(states[0].course, source_mass=last["source_mass"], base=last["base"], updates=len(found[0]))
    for state, group in zip(states, groups):
        state.end_runs(group)
    try:
        updates = 1
        while active := [s for s, group in zip(states, groups) if len(s.ended) < len(group)]:
            most = min(s.look_ahead(groups[s.number]) for s in active)
            ranks = _take_turn(graph, ranks, active, min(updates, most), store)
            ends = [s.end_runs(groups[s.number]) for s in active]
            store.commit([s.steps[-1] for s in active], any(ends))
            updates = min(2 * updates, store.updates_a_turn)
    except BaseException:
        store.discard()
        raise
    ended = {at: end for state in states for at, end in state.ended.items()}
    return [_result(graph, ended[at]) for at in range(len(runs))]


def pagerank(
    edges: DataFrame | None = None,
    *,
    damping: float = 0.85,
    tolerance: float | None = None,
    iterations: int | None = None,
    max_iterations: int = 200,
    dead_ends: str = "redistribute",
    distinct: bool = False,
    num_nodes: int | None = None,
    initial_ranks: DataFrame | None = None,
    restart: DataFrame | None = None,
    state_dir: str | None = None,
    num_partitions: int | None = None,
    skew_threshold: int | None = None,
    prepared: PreparedGraph | None = None,
) -> PageRankResult:
    """Rank every vertex of ``edges(src, dst)``.

    Stops after the first update with ``δ ≤ tolerance`` (default 1e-6) or after
    ``max_iterations``; with ``iterations=k`` applies exactly ``k`` updates
    (0 returns the starting vector).  ``num_nodes`` may declare more vertices
    than the edges name; the surplus acts as unnamed isolated vertices.
    ``initial_ranks(id, rank)`` may replace the uniform start: missing vertices
    get ``1/M`` and the vector is rescaled to sum to one.  ``restart(id, rank)`` names the
    vertices that free rank goes to, by their share, instead of to all; the run also starts
    there.  If none of them is a vertex, all ranks are 0.

    With ``state_dir`` every update is written there and a rerun resumes after the last one.
    ``prepared`` (from :func:`prepare_graph`) replaces ``edges`` so that several runs share
    one preparation; its owner releases it.
    """
    run = RankRun(
        damping, tolerance, iterations, max_iterations, dead_ends, distinct, num_nodes, initial_ranks, restart
    )
    if prepared is not None:
        if state_dir:
            raise ValueError("a resumable run prepares its own graph; pass edges, not prepared")
        return rank_together(prepared, [run])[0]
    options = dict(distinct=distinct, num_partitions=num_partitions, skew_threshold=skew_threshold)
    store = None
    if state_dir:
        store = ResumableStore(edges.sparkSession, state_dir)
        graph = store.open_graph(edges, run, options)
    else:
        graph = prepare_graph(edges, **options)
    try:
        return rank_together(graph, [run], store)[0]
    finally:
        graph.release()
