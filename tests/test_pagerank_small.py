"""Known answers on small graphs, worked with exact fractions and a dense solve."""

import os

import pytest

from linkrank import RankRun, pagerank, rank_together
from linkrank.plans import pagerank as ranking, prepared
from linkrank.plans.prepared import prepare_graph
from tests.conftest import edges_of

CYCLE = [(2, 0), (0, 1), (1, 2)]
SINK = [(0, 1)]
MIXED = [(3, 1), (3, 2), (3, 2), (1, 2), (2, 2), (2, 3), (2, 9), (5, 3)]
TRAP = [("y", "y"), ("y", "a"), ("a", "y"), ("a", "m"), ("m", "m")]
PERIODIC = [(0, 2), (0, 1), (1, 0), (2, 0)]


def ranks_of(result):
    return [r["rank"] for r in result.ranks.orderBy("id").collect()]


def approx(values, expected, tol=1e-9):
    assert len(values) == len(expected)
    for a, b in zip(values, expected):
        assert a == pytest.approx(b, abs=tol)


@pytest.mark.parametrize(
    "graph, options, one_update, limit, updates",
    [
        (CYCLE, {}, [1 / 3] * 3, [1 / 3] * 3, 1),
        (SINK, {}, [0.2875, 0.7125], [20 / 57, 37 / 57], 17),
        (SINK, {"dead_ends": "drop"}, [0.075, 0.5], [0.075, 0.13875], 3),
        (SINK, {"num_nodes": 3}, [0.238888888889, 0.522222222222], [20 / 77, 37 / 77], 12),
        (
            MIXED,
            {},
            [0.120666666667, 0.404, 0.290666666667, 0.064, 0.120666666667],
            [0.124496183592, 0.411346379916, 0.227577526924, 0.060015884296, 0.176564025272],
            13,
        ),
        (
            MIXED,
            {"distinct": True},
            [0.149, 0.375666666667, 0.290666666667, 0.064, 0.120666666667],
            [0.153149608801, 0.395339687836, 0.221323828040, 0.059086981884, 0.171099893438],
            15,
        ),
        (
            MIXED,
            {"distinct": True, "dead_ends": "drop"},
            [0.115, 0.341666666667, 0.256666666667, 0.03, 0.086666666667],
            [0.077758046147, 0.200724258658, 0.112371873286, 0.03, 0.086871873286],
            33,
        ),
    ],
)
def test_known_graphs(spark, graph, options, one_update, limit, updates):
    edges = edges_of(spark, graph, "long")
    first = pagerank(edges, iterations=1, **options)
    approx(ranks_of(first), one_update)
    conv = pagerank(edges, **options)
    assert conv.iterations == updates
    assert conv.converged
    approx(ranks_of(conv), limit, tol=6e-6)


def test_trap_string_ids(spark):
    edges = edges_of(spark, TRAP)
    first = pagerank(edges, iterations=1, damping=0.8)
    # ids in order a, m, y
    approx(ranks_of(first), [1 / 5, 7 / 15, 1 / 3])
    conv = pagerank(edges, damping=0.8)
    assert conv.iterations == 29
    approx(ranks_of(conv), [5 / 33, 21 / 33, 7 / 33], tol=6e-6)


def test_periodic_never_converges(spark):
    res = pagerank(edges_of(spark, PERIODIC, "long"), damping=1.0, max_iterations=5)
    assert res.iterations == 5 and not res.converged
    for row in res.trace.collect():
        assert row["l1"] == pytest.approx(2 / 3)


def test_zero_iterations_is_uniform(spark):
    res = pagerank(edges_of(spark, MIXED, "long"), iterations=0)
    approx(ranks_of(res), [0.2] * 5)
    assert res.iterations == 0


def test_trace_shrinks(spark):
    res = pagerank(edges_of(spark, MIXED, "long"))
    rows = res.trace.orderBy("iteration").collect()
    assert [r["iteration"] for r in rows] == list(range(1, len(rows) + 1))
    for a, b in zip(rows, rows[1:]):
        assert b["l1"] <= 0.85 * a["l1"] + 1e-15
    assert rows[0]["retained"] == pytest.approx(0.68)


@pytest.mark.parametrize(
    "kwargs",
    [
        {"damping": 1.5},
        {"tolerance": 0.0},
        {"tolerance": 1.0},
        {"tolerance": 1e-3, "iterations": 3},
        {"iterations": -1},
        {"max_iterations": 0},
        {"dead_ends": "keep"},
    ],
)
def test_rejects_bad_parameters(spark, kwargs):
    with pytest.raises(ValueError):
        pagerank(edges_of(spark, MIXED, "long"), **kwargs)


def test_rejects_too_few_nodes(spark):
    with pytest.raises(ValueError):
        pagerank(edges_of(spark, MIXED, "long"), num_nodes=4)


def test_hot_source_path_matches(spark):
    """Splitting a high-degree source onto the broadcast path gives the same ranks."""
    edges = [(0, i) for i in range(1, 40)] + [(i, (i * 7) % 40) for i in range(1, 40)] + [(5, 0)]
    df = edges_of(spark, edges, "long")
    plain = ranks_of(pagerank(df, iterations=6))
    split = ranks_of(pagerank(df, iterations=6, skew_threshold=3))
    approx(split, plain, tol=1e-15)


def test_empty_graph(spark):
    res = pagerank(edges_of(spark, [], "long"))
    assert res.ranks.count() == 0 and res.iterations == 0


def test_resume_from_state(spark, scratch):
    edges = edges_of(spark, MIXED, "long")
    state = f"{scratch}/state"
    partial = pagerank(edges, iterations=4, state_dir=state)
    assert partial.iterations == 4
    # A rerun with a stop rule continues from update 4 instead of starting over.
    resumed = pagerank(edges, state_dir=state)
    fresh = pagerank(edges)
    assert resumed.iterations == fresh.iterations
    approx(ranks_of(resumed), ranks_of(fresh), tol=1e-15)


def test_shared_preparation(spark):
    from linkrank import prepare_graph

    edges = edges_of(spark, MIXED, "long")
    prep = prepare_graph(edges, distinct=True)
    a = ranks_of(pagerank(prepared=prep, dead_ends="drop"))
    b = ranks_of(pagerank(prepared=prep))
    prep.release()
    approx(a, [0.077758046147, 0.200724258658, 0.112371873286, 0.03, 0.086871873286], tol=6e-6)
    approx(b, [0.153149608801, 0.395339687836, 0.221323828040, 0.059086981884, 0.171099893438], tol=6e-6)


STAR = [(1, k) for k in range(2, 40)] + [(k, 1) for k in range(2, 20)] + [(5, 6), (6, 7)]


@pytest.mark.parametrize("partitions", [2, 16])
def test_resumes_with_other_partitions(spark, scratch, partitions):
    edges = edges_of(spark, STAR, "long")
    pagerank(edges, iterations=3, state_dir=f"{scratch}/state", num_partitions=2)
    resumed = pagerank(edges, iterations=6, state_dir=f"{scratch}/state", num_partitions=partitions)
    fresh = pagerank(edges, iterations=6)
    approx(ranks_of(resumed), ranks_of(fresh))
    assert resumed.iterations == 6


def test_resumes_after_a_stop_in_the_first_update(spark, scratch):
    edges = edges_of(spark, STAR, "long")
    os.makedirs(f"{scratch}/state/ranks/update=1/_temporary")
    resumed = pagerank(edges, iterations=2, state_dir=f"{scratch}/state")
    approx(ranks_of(resumed), ranks_of(pagerank(edges, iterations=2)))


def test_refuses_the_state_of_another_run(spark, scratch):
    edges = edges_of(spark, STAR, "long")
    pagerank(edges, iterations=1, state_dir=f"{scratch}/state")
    with pytest.raises(ValueError, match="another run"):
        pagerank(edges, iterations=1, damping=0.5, state_dir=f"{scratch}/state")
    with pytest.raises(ValueError, match="another run"):
        pagerank(edges_of(spark, STAR[1:], "long"), iterations=1, state_dir=f"{scratch}/state")


@pytest.mark.parametrize("kind", ["long", "string"])
def test_rejects_null_endpoints(spark, kind):
    with pytest.raises(ValueError, match="null endpoints"):
        pagerank(edges_of(spark, [(1, 2), (2, None)] if kind == "long" else [("a", "b"), ("b", None)], kind))


def test_edges_stay_cached_between_updates(spark):
    graph = prepare_graph(edges_of(spark, STAR, "long"))
    pagerank(prepared=graph, iterations=2)
    assert graph.normal.storageLevel.useMemory
    graph.release()


@pytest.mark.parametrize("kind", ["long", "string"])
def test_runs_together_equal_single_runs(spark, kind):
    pairs = STAR + STAR[:9] + [(1, 2)] * 3
    edges = edges_of(spark, pairs if kind == "long" else [(str(a), str(b)) for a, b in pairs], kind)
    start = spark.createDataFrame([(pairs[0][0] if kind == "long" else "1", 1.0)], f"id {kind}, rank double")
    settings = [
        {"tolerance": 0.1},
        {"distinct": True, "iterations": 2},
        {"damping": 0.5, "dead_ends": "drop", "iterations": 5},
        {"iterations": 0, "num_nodes": 99},
        {"num_nodes": 99, "tolerance": 0.1, "distinct": True},
        {"initial_ranks": start, "max_iterations": 3},
        {"restart": start, "iterations": 3},
    ]
    graph = prepare_graph(edges, skew_threshold=10)
    together = rank_together(graph, [RankRun(**s) for s in settings])
    graph.release()
    for setting, result in zip(settings, together):
        alone = pagerank(edges, **setting)
        assert (result.iterations, result.converged) == (alone.iterations, alone.converged)
        approx(ranks_of(result), ranks_of(alone), tol=1e-14)


def test_restart_ranks_equal_a_dense_solve(spark):
    """All free rank goes back to two vertices, one of them three times as often."""
    import numpy as np

    n, shares = 6, np.array([0.75, 0, 0, 0.25, 0, 0])
    edges = [(0, 1), (1, 2), (2, 0), (2, 3), (3, 4), (5, 0)]
    walk = np.zeros((n, n))
    for a, b in edges:
        walk[b, a] = 1 / sum(a == c for c, _ in edges)
    sources = np.isin(np.arange(n), [a for a, _ in edges])
    free = np.outer(shares, 1 - 0.85 * sources)
    values, vectors = np.linalg.eig(0.85 * walk + free)
    exact = np.real(vectors[:, np.argmax(np.real(values))])
    restart = spark.createDataFrame([(0, 3.0), (3, 1.0), (77, 5.0)], "id long, rank double")
    result = pagerank(edges_of(spark, edges, "long"), restart=restart.where("id < 77"), tolerance=1e-4)
    approx(ranks_of(result), list(exact / exact.sum()), tol=1e-3)
    assert ranks_of(result)[5] == 0
    none = pagerank(edges_of(spark, edges, "long"), restart=restart.where("id = 77"))
    approx(ranks_of(none), [0.0] * n)


@pytest.mark.parametrize("looser", [{"tolerance": 1e-2}, {"iterations": 3}, {"iterations": 12}, {"max_iterations": 2}])
def test_a_looser_stop_rule_ends_where_a_fresh_run_does(spark, scratch, looser):
    edges = edges_of(spark, MIXED, "long")
    pagerank(edges, state_dir=f"{scratch}/state")
    resumed, fresh = pagerank(edges, state_dir=f"{scratch}/state", **looser), pagerank(edges, **looser)
    assert (resumed.iterations, resumed.converged) == (fresh.iterations, fresh.converged)
    approx(ranks_of(resumed), ranks_of(fresh), tol=1e-15)


def test_keeps_the_last_two_rank_tables(spark, scratch):
    edges = edges_of(spark, STAR, "long")
    result = pagerank(edges, iterations=6, state_dir=f"{scratch}/state")
    assert len(os.listdir(f"{scratch}/state/ranks")) <= 3
    assert result.ranks.count() == 39


def test_refuses_other_starting_ranks(spark, scratch):
    edges, start = edges_of(spark, STAR, "long"), spark.createDataFrame([(1, 0.5)], "id long, rank double")
    pagerank(edges, iterations=1, state_dir=f"{scratch}/state", initial_ranks=start)
    with pytest.raises(ValueError, match="another run"):
        pagerank(edges, iterations=1, state_dir=f"{scratch}/state")


def test_runs_that_differ_only_in_their_end_share_ranks(spark, monkeypatch):
    graph, update, shared = prepare_graph(edges_of(spark, MIXED, "long")), ranking._update, []
    settings = [{"iterations": 3}, {"tolerance": 1e-2}, {"iterations": 0}, {"iterations": 3, "damping": 0.5}]
    alone = [pagerank(prepared=graph, **s) for s in settings]
    monkeypatch.setattr(ranking, "_update", lambda *a: shared.append(len(a[2])) or update(*a))
    together = rank_together(graph, [RankRun(**s) for s in settings])
    graph.release()
    assert shared[:3] == [2, 2, 2] and set(shared[3:]) == {1}
    for a, b in zip(together, alone):
        assert (a.iterations, a.converged, a.trace.count()) == (b.iterations, b.converged, b.iterations)
        approx(ranks_of(a), ranks_of(b), 1e-12)


def test_a_share_goes_once_to_each_block(spark):
    """However many links a hub has, an update sends its share once to each block of targets."""
    graph = prepare_graph(edges_of(spark, [(1, k) for k in range(300)] + [(k, 1) for k in range(300)], "long"), num_partitions=3)
    (sent,) = graph.normal.where("part = 'route'").selectExpr("sum(length(a)) / 4").first()
    graph.release()
    assert sent == 3 + 299


def test_ids_with_one_hash_stay_apart(spark, monkeypatch):
    from pyspark.sql import functions as F

    key = prepared._key
    # Made up for the test: with the first seed, all ids share their key.
    monkeypatch.setattr(prepared, "_key", lambda seed, c, encode: key(seed, c, encode) if seed else F.lit(7).cast("long"))
    approx(ranks_of(pagerank(edges_of(spark, TRAP), damping=0.8, iterations=1)), [1 / 5, 7 / 15, 1 / 3])


def test_several_updates_share_a_turn(spark, monkeypatch):
    """Turns of 1, 2, 4 and 8 updates write four tables; a run that ends within a turn stops there."""
    saved, save, edges = [], ranking.RunStore.save, edges_of(spark, MIXED, "long")
    monkeypatch.setattr(ranking.RunStore, "save", lambda store, table: saved.append(1) or save(store, table))
    result = pagerank(edges, iterations=15)
    assert len(saved) == 4 and [s["iteration"] for s in result.steps] == list(range(1, 16))
    tolerance = result.steps[8]["l1"] * 1.0001
    early = pagerank(edges, tolerance=tolerance)
    assert early.iterations == next(s["iteration"] for s in result.steps if s["l1"] <= tolerance)
    approx(ranks_of(early), ranks_of(pagerank(edges, iterations=early.iterations)), tol=1e-15)


@pytest.mark.parametrize("dead_ends", ["redistribute", "drop"])
def test_runs_that_differ_in_damping_send_one_share(spark, monkeypatch, dead_ends):
    graph, sent, update = prepare_graph(edges_of(spark, MIXED, "long")), [], ranking._update

    def watch(graph, table, active, left):
        sent.append(len(ranking._leaders([state.course for state in active])))
        return update(graph, table, active, left)

    monkeypatch.setattr(ranking, "_update", watch)
    ends = [(0.0, 3), (0.5, 12), (0.85, 12), (0.95, 5)]
    runs = [RankRun(damping=beta, iterations=k, dead_ends=dead_ends, num_nodes=7) for beta, k in ends]
    together = rank_together(graph, runs)
    assert set(sent) == {1}
    for (beta, k), result in zip(ends, together):
        ranks, out = dict.fromkeys({v for pair in MIXED for v in pair}, 1 / 7), [a for a, _ in MIXED]
        for _ in range(k):
            kept = beta * sum(ranks[v] for v in set(out)) if dead_ends == "redistribute" else beta
            flow = {v: sum(ranks[a] / out.count(a) for a, b in MIXED if b == v) for v in ranks}
            ranks = {v: beta * flow[v] + (1 - kept) / 7 for v in ranks}
        approx(ranks_of(result), [ranks[v] for v in sorted(ranks)], 1e-13)
