"""Loading edges from text files, appended exports and what a ranking leaves on disk."""

import glob
import os

import pytest

from linkrank import pagerank, read_edges
from linkrank.plans import pagerank as ranking
from linkrank.plans.crawl_queries import export_edge_lines
from tests.conftest import edges_of


def test_read_edges(spark, scratch):
    path = f"{scratch}/edges.txt"
    with open(path, "w") as file:
        file.write("# from to\n1 2\n\n 0001\t3 x\n1 2\n7\n")
    dropped = read_edges(spark, path, id_type="long", on_malformed="drop")
    assert sorted(map(tuple, dropped.collect())) == [(1, 2), (1, 2), (1, 3)]
    with pytest.raises(Exception, match="malformed edge line"):
        read_edges(spark, path).count()
    with open(f"{scratch}/titles.txt", "w") as file:
        file.write("North Sea\tRed Sea\n")
    titles = read_edges(spark, f"{scratch}/titles.txt", sep="\t")
    assert [tuple(r) for r in titles.collect()] == [("North Sea", "Red Sea")]


def test_appended_export(spark, data_dir, scratch):
    folder, out = f"{data_dir}/sf0.001", f"{scratch}/export"
    once = export_edge_lines(spark, folder, out).count()
    assert export_edge_lines(spark, folder, out, mode="append").count() == 2 * once


def rank_tables(spark):
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return set(glob.glob(os.path.join(root, "pagerank-ranks-*", "*")))


def test_old_rank_tables_go(spark, monkeypatch):
    edges, before = edges_of(spark, [(0, 1), (1, 2), (2, 0), (2, 1)], "long"), rank_tables(spark)
    result = pagerank(edges, iterations=6)
    assert len(rank_tables(spark) - before) == 2
    assert result.ranks.count() == 3
    before, update = rank_tables(spark), ranking._update

    def stop_late(prep, ranks, beta, c):
        if len(rank_tables(spark) - before) == 2:
            raise RuntimeError("stopped")
        return update(prep, ranks, beta, c)

    monkeypatch.setattr(ranking, "_update", stop_late)
    with pytest.raises(RuntimeError, match="stopped"):
        pagerank(edges, iterations=6)
    assert rank_tables(spark) == before
