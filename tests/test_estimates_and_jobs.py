"""Queries without a single exact answer, checked against exact or brute-force results."""

import math
import os

import pandas as pd
import pytest

from linkrank import pagerank
from linkrank.operators import graph as G
from linkrank.operators import ranks as R
from linkrank.operators.walks import monte_carlo_ranks
from linkrank.plans import crawl_queries as cq
from linkrank.plans import snapshot_queries as snq
from linkrank.plans.graphs import crawl_graph, crawl_rows
from tests.conftest import edges_of


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_approx_vertex_count(spark, small):
    est = cq.crawl_approx_vertex_count(spark, small).first().vertices
    exact = G.vertices(crawl_rows(spark, small)).count()
    assert abs(est - exact) <= 0.05 * exact


def test_approx_rank_quantiles(spark, small):
    ranks = cq.rank_crawl(spark, small).ranks
    values = sorted(r["rank"] for r in ranks.collect())
    n = len(values)
    for row in cq.crawl_rank_quantiles(spark, small).collect():
        target = math.ceil(row.q * n)
        positions = [i + 1 for i, v in enumerate(values) if v == row["rank"]]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_approx_top_in_degree(spark, small):
    got = {r.id: r.in_degree for r in cq.crawl_top_in_degree(spark, small).collect()}
    exact = {r.id: r.in_degree for r in G.in_degrees(crawl_graph(spark, small)).collect()}
    e = crawl_graph(spark, small).count()
    k20 = sorted(exact.values(), reverse=True)[19]
    assert len(got) == 20
    for i, d in got.items():
        assert abs(d - exact[i]) <= 0.001 * e and exact[i] >= k20 - 0.002 * e
    assert all(i in got for i, d in exact.items() if d > k20 + 0.002 * e)


def test_monte_carlo_close_to_power_iteration(spark):
    pairs = [(i, (i * 3 + 1) % 30) for i in range(30)] + [(i, (i * 7 + 2) % 30) for i in range(0, 30, 2)]
    pairs += [(5, 30), (6, 31)]  # two dead ends
    e = edges_of(spark, pairs, "long")
    exact = pagerank(e, tolerance=1e-10).ranks
    est = monte_carlo_ranks(e, walks=400, seed=3)
    l1 = R.rank_distance(exact, est.select("id", "rank")).first().l1
    assert l1 < 0.08
    again = monte_carlo_ranks(e, walks=400, seed=3)
    assert sorted(est.collect()) == sorted(again.collect())


def test_late_link_audit_matches_brute_force(spark, small):
    path = os.path.join(small, "crawl_links.parquet")
    pdf = pd.read_parquet(path, columns=["seen_at"])
    seen = pd.to_datetime(pdf["seen_at"], utc=True)
    before = seen.cummax().shift(1)
    late = (seen < before - pd.Timedelta(hours=1)).fillna(False)
    hours = seen.dt.floor("h")
    want = pd.DataFrame({"h": hours, "late": late}).groupby("h")["late"].agg(["size", "sum"])
    got = cq.late_link_report(spark.read.parquet(path)).collect()
    got_map = {pd.Timestamp(r.window_start).tz_localize("UTC"): (r.links, r.late_links) for r in got}
    assert len(got_map) == len(want)
    for h, row in want.iterrows():
        assert got_map[h] == (row["size"], row["sum"])


def test_publish_snapshot_twice(spark, small, scratch):
    table = f"{scratch}/rank_snapshots"
    spark.read.parquet(os.path.join(small, "rank_snapshots.parquet")).write.partitionBy("snapshot_id").parquet(table)
    before = spark.read.parquet(table).where("snapshot_id < 4").count()
    first = snq.publish_current_ranks(spark, small, table).count()
    second = snq.publish_current_ranks(spark, small, table).count()
    after = spark.read.parquet(table)
    assert first == second == after.where("snapshot_id = 4").count()
    assert after.where("snapshot_id < 4").count() == before
    assert after.where("snapshot_id = 4").select("url").distinct().count() == first


def test_incremental_refresh_within_error(spark, small):
    got = snq.incremental_rank_refresh(spark, small)
    exact = pagerank(snq.merged_graph(spark, small), tolerance=1e-13, max_iterations=1000).ranks
    assert R.rank_distance(got, exact).first().l1 <= 1e-6


def test_surfers_do_not_carry_ids(spark):
    """Long ids, made up for the test, are written with the links but not with every surfer."""
    import os

    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")

    def written():
        return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(root) for name in names)

    ids, before = [f"{k:02d}" + "x" * 5000 for k in range(20)], written()
    edges = spark.createDataFrame([(ids[k], ids[(k + step) % 20]) for k in range(20) for step in (1, 3)], "src string, dst string")
    assert monte_carlo_ranks(edges, walks=100, damping=0.3).count() == 20
    assert written() - before < 100 * 20 * 5000 / 4
