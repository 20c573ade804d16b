"""Streaming jobs: several micro-batches, a stop and a restart give the batch result."""

import os

import pytest
from pyspark.sql import functions as F
from linkrank.operators import graph as G
from linkrank.plans.crawl_queries import crawl_edge_table
from linkrank.streaming import jobs as J
from linkrank.streaming.sources import read_table_stream


def _split(spark, src_path, out_dir, parts):
    """Write the table as ``parts`` files in row order, returning their folders."""
    df = spark.read.parquet(src_path).withColumn("_i", F.monotonically_increasing_id())
    n = df.count()
    paths = []
    for p in range(parts):
        lo, hi = n * p // parts, n * (p + 1) // parts
        part = df.orderBy("_i").limit(hi).orderBy(F.col("_i").desc()).limit(hi - lo).drop("_i")
        path = f"{out_dir}/part-{p}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = f"{folder}/file-{i:03d}.parquet"
                if not os.path.exists(target):
                    os.link(f"{p}/{f}", target)


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


@pytest.fixture(scope="module")
def crawl_path(data_dir):
    return os.path.join(data_dir, "sf0.001", "crawl_links.parquet")


@pytest.fixture(scope="module")
def changes_path(data_dir):
    return os.path.join(data_dir, "sf0.001", "link_changes.parquet")


def _run_twice(spark, scratch, source_path, job):
    paths = _split(spark, source_path, f"{scratch}/split", 4)
    live = f"{scratch}/live"
    out_dir = f"{scratch}/out"
    _stage(paths, live, 2)
    job(read_table_stream(spark, live, max_files_per_trigger=1), out_dir)
    _stage(paths, live, 4)
    # The rerun resumes from the checkpoint and only reads the two new files.
    return job(read_table_stream(spark, live, max_files_per_trigger=1), out_dir)


def test_edge_table_stream_restart(spark, scratch, crawl_path):
    got = _run_twice(spark, scratch, crawl_path, J.stream_edge_table)
    want = crawl_edge_table(spark.read.parquet(crawl_path))
    assert _rows(got) == _rows(want)


def test_dead_ends_stream_restart(spark, scratch, crawl_path):
    got = _run_twice(spark, scratch, crawl_path, J.stream_dead_ends)
    links = spark.read.parquet(crawl_path).where("dst_url is not null and dst_url <> ''")
    want = G.dead_ends(links.select(F.col("src_url").alias("src"), F.col("dst_url").alias("dst")))
    assert _rows(got) == _rows(want)


def test_in_degree_stream_restart(spark, scratch, crawl_path):
    got = _run_twice(spark, scratch, crawl_path, J.stream_in_degrees)
    links = spark.read.parquet(crawl_path).where("dst_url is not null and dst_url <> ''")
    want = links.groupBy(F.col("dst_url").alias("id")).agg(F.count_distinct("src_url").alias("in_degree"))
    assert _rows(got) == _rows(want)


def test_hourly_link_counts_restart(spark, scratch, crawl_path):
    got = _run_twice(spark, scratch, crawl_path, J.stream_hourly_link_counts)
    links = spark.read.parquet(crawl_path)
    usable = F.col("dst_url").isNotNull() & (F.col("dst_url") != "")
    want = links.groupBy(F.window("seen_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("links"),
        F.count_distinct("src_url").alias("pages"),
        F.count_distinct(F.when(usable, F.struct("src_url", "dst_url"))).alias("distinct_edges"),
    )
    assert _rows(got) == _rows(want)
