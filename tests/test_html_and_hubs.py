"""Links from HTML, hub scores, rank origins and numbered exports; all pages are made up for the tests."""

import numpy as np
import pytest
from linkrank.plans.hub_scores import hub_scores
from tests.conftest import edges_of

BASE = "http://a/b/c/d;p?q"


def test_hub_scores_equal_dense_updates(spark):
    pairs = [(1, 2), (1, 3), (4, 3), (4, 3), (5, 5), (3, 1), (4, 2), (6, 3)]
    links = np.zeros((6, 6))
    for a, b in pairs:
        links[a - 1, b - 1] = 1
    a, h, updates, change = np.full(6, 1 / 6), np.full(6, 1 / 6), 0, 1
    while change > 1e-3:
        more = links.T @ h
        more /= more.sum()
        back = links @ more
        back /= back.sum()
        a, h, updates, change = more, back, updates + 1, abs(more - a).sum() + abs(back - h).sum()
    result = hub_scores(edges_of(spark, pairs, "long"), tolerance=1e-3)
    assert (result.updates, result.converged) == (updates, True)
    found = sorted(map(tuple, result.scores.collect()))
    assert [x for _, x, _ in found] == pytest.approx(list(a)) and [x for _, _, x in found] == pytest.approx(list(h))
    assert hub_scores(edges_of(spark, [], "long")).scores.count() == 0
