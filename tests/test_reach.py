"""The bow-tie shape of graphs and distances in them against plain search."""

import random

import pytest

from linkrank.operators import reach
from linkrank.operators.reach import bow_tie, harmonic_centrality
from tests.conftest import edges_of


def shape(pairs):
    ids = sorted({v for pair in pairs for v in pair}, key=lambda v: v.encode() if isinstance(v, str) else v)

    def reach(start, ahead):
        found, todo = {start}, [start]
        while todo:
            now = todo.pop()
            todo += (more := {b for a, b in ahead if a == now} - found)
            found |= more
        return found

    forward = {v: reach(v, pairs) for v in ids}
    sets = {v: frozenset(u for u in forward[v] if v in forward[u]) for v in ids}
    core = sets[min(ids, key=lambda v: (-len(sets[v]), ids.index(min(sets[v], key=ids.index))))]
    member = next(iter(core))
    side = lambda v: "in" if member in forward[v] else "out" if v in forward[member] else "other"
    return {v: "core" if v in core else side(v) for v in ids}


def random_graph(seed):
    draw = random.Random(seed)
    n = draw.randrange(4, 25)
    return [(draw.randrange(n), draw.randrange(n)) for _ in range(int(n * draw.uniform(0.6, 1.6)))]


CHAIN = [(i, i + 1) for i in range(9)]
# Two large circles, of which the one behind has fewer links but the smaller id.
CIRCLES = [(9, 8), (8, 7), (7, 9), (9, 9), (7, 1), (1, 2), (2, 3), (3, 1), (5, 6), (6, 5), (6, 7), (3, 11)]


@pytest.mark.parametrize("pairs", [CHAIN, CIRCLES, CIRCLES * 2 + [(8, 9), (9, 7)], [(4, 4)], random_graph(1), random_graph(2), random_graph(3)])
def test_parts_equal_plain_search(spark, pairs):
    found = bow_tie(edges_of(spark, pairs, "long"))
    assert {r.id: r.part for r in found.collect()} == shape(pairs)


def test_string_ids_and_empty_graph(spark):
    pairs = [("é", "z"), ("z", "é"), ("B", "a"), ("a", "B"), ("a", "Z "), ("Z ", "Z ")]
    assert {r.id: r.part for r in bow_tie(edges_of(spark, pairs)).collect()} == shape(pairs)
    assert bow_tie(edges_of(spark, [])).count() == 0


def distances_to(pairs, goal):
    found, todo = {goal: 0}, [goal]
    for now in todo:
        more = {a for a, b in pairs if b == now} - found.keys()
        found |= dict.fromkeys(more, found[now] + 1)
        todo += more
    return found


@pytest.mark.parametrize("pairs", [CHAIN, CIRCLES * 2, random_graph(4), [(i, 500 + i % 3) for i in range(400)] + [(500, 501), (501, 900)]])
def test_centrality_equals_the_sum_over_distances(spark, pairs):
    found = {r.id: r.centrality for r in harmonic_centrality(edges_of(spark, pairs, "long")).collect()}
    assert found.keys() == {v for pair in pairs for v in pair}
    for vertex, value in found.items():
        exact = sum(1 / d for d in distances_to(pairs, vertex).values() if d)
        assert value == pytest.approx(exact, rel=0.1) and (exact or value == 0)


def test_sampled_distances_suffice_in_a_large_core(spark, monkeypatch):
    draw, n = random.Random(5), 400
    pairs = [(i, (i + 1) % n) for i in range(n)] + [(draw.randrange(n), draw.randrange(n)) for _ in range(3 * n)]
    pairs += [(n + i, i) for i in range(20)] + [(i, 2 * n + i % 7) for i in range(60)]
    monkeypatch.setattr(reach, "SAMPLE", 128)
    monkeypatch.setattr(reach, "SKETCH_BITS", 4)  # too coarse for the core, exact for what lies around it
    found = {r.id: r.centrality for r in harmonic_centrality(edges_of(spark, pairs, "long")).collect()}
    assert found.keys() == {v for pair in pairs for v in pair}
    for vertex in [*range(0, n, 9), *range(n, n + 20), *range(2 * n, 2 * n + 7)]:
        exact = sum(1 / d for d in distances_to(pairs, vertex).values() if d)
        assert found[vertex] == pytest.approx(exact, rel=0.1) and (exact or found[vertex] == 0)
