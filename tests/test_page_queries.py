"""Reports over crawled pages on small tables; links and texts are made up for the tests."""

import datetime as dt
import os

import pytest

from linkrank import read_edges
from linkrank.plans import daily_export as de


def day(n, hour=12):
    return dt.datetime(2026, 3, n, hour, tzinfo=dt.timezone.utc)


EXPORTED = [
    ("a", "b", 3), ("a", "b", 1), ("b c", "a ", 1), ("a", "c", 2), ("#note", "x", 2), ("t\tb", "x", 2), (" ", "\f", 2), ("x", "#y", 3),
]


def test_daily_export_resumes_and_loads_back(spark, scratch):
    rows = [(s, t, day(n, 0)) for s, t, n in EXPORTED] + [("a", None, day(5)), ("a", "", day(5))]
    edges = de.first_days(spark.createDataFrame(rows, "src_url string, dst_url string, seen_at timestamp"))
    expected = [(dt.date(2026, 3, 1), 2, 2), (dt.date(2026, 3, 2), 1, 3), (dt.date(2026, 3, 3), 1, 4)]
    assert [tuple(r) for r in de.append_by_day(edges.where("day < '2026-03-03'"), scratch).collect()] == expected[:2]
    before = {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(scratch) for f in files}
    assert [tuple(r) for r in de.append_by_day(edges, scratch).collect()] == expected
    after = {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(scratch) for f in files}
    assert before.items() <= after.items()
    loaded = read_edges(spark, f"{scratch}/lines", sep="\t")
    assert sorted(map(tuple, loaded.collect())) == [("a", "b"), ("a", "c"), ("b c", "a "), ("x", "#y")]
    assert {r.src for r in spark.read.parquet(f"{scratch}/rejected").collect()} == {"#note", "t\tb", " "}
