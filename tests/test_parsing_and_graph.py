"""Line parsing, graph operators, repair and numbering on small made-up inputs."""

import pytest

from linkrank.operators import graph as G
from linkrank.operators import ranks as R
from linkrank.plans.file_queries import first_appearance_index
from linkrank.sources.edge_lines import (
    classify_tab_lines,
    classify_whitespace_lines,
    line_profile,
    parse_tab_lines,
    parse_whitespace_lines,
)
from linkrank.sources.text_files import read_line_files, write_edges
from tests.conftest import edges_of

MIXED = [(3, 1), (3, 2), (3, 2), (1, 2), (2, 2), (2, 3), (2, 9), (5, 3)]

# Made-up raw lines covering the dirty cases of edge-list files.
DIRTY = [
    "1\t2",
    "\t1   2",
    "1 2 99",
    "01 -2",
    "# FromNodeId ToNodeId",
    "",
    "  \t ",
    "7",
    "a b\tc",
    "5 6\r",
    "9223372036854775808 1",
    "+4 0004",
    "   # indented comment",
]


def lines_df(spark, values, name="f.txt"):
    rows = [(name, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def test_whitespace_lines_as_strings(spark):
    got = parse_whitespace_lines(lines_df(spark, DIRTY), "string").orderBy("line_no").collect()
    assert [(r.src, r.dst) for r in got] == [
        ("1", "2"),
        ("1", "2"),
        ("1", "2"),
        ("01", "-2"),
        ("a", "b"),
        ("5", "6"),
        ("9223372036854775808", "1"),
        ("+4", "0004"),
    ]


def test_whitespace_lines_as_longs(spark):
    classified = classify_whitespace_lines(lines_df(spark, DIRTY), "long").orderBy("line_no").collect()
    kinds = [r.kind for r in classified]
    assert kinds == [
        "edge", "edge", "edge", "edge", "comment", "blank", "blank",
        "malformed", "malformed", "edge", "malformed", "edge", "comment",
    ]
    reasons = {r.line_no: r.reason for r in classified if r.reason}
    assert reasons == {8: "one_token", 9: "not_integer", 11: "not_integer"}
    edges = {(r.src, r.dst) for r in classified if r.kind == "edge"}
    assert edges == {(1, 2), (1, -2), (5, 6), (4, 4)}


def test_tab_lines(spark):
    values = ["a b\tc", "x\ty\tz", "no tab here", "\tmissing", "# c", "", "T \tU ", "t\tu"]
    got = classify_tab_lines(lines_df(spark, values)).orderBy("line_no").collect()
    assert [r.kind for r in got] == ["edge", "edge", "malformed", "malformed", "comment", "blank", "edge", "edge"]
    assert got[2].reason == "no_tab" and got[3].reason == "empty_id"
    assert (got[6].src, got[6].dst) == ("T ", "U ")
    assert got[1].extra and not got[0].extra
    assert parse_tab_lines(lines_df(spark, values)).count() == 4


def test_line_profile_counts_repeats(spark):
    values = ["1 2", "1 2", "# x", "", "3", "1 2 3", "1 2"]
    prof = line_profile(classify_whitespace_lines(lines_df(spark, values), "long"), "id_lines").first()
    assert (prof.lines, prof.blank_lines, prof.comment_lines, prof.malformed_lines) == (7, 1, 1, 1)
    assert (prof.edge_lines, prof.extra_lines, prof.repeated_lines) == (4, 1, 2)


def test_graph_operators_on_mixed(spark):
    e = edges_of(spark, MIXED, "long")
    assert G.distinct_edges(e).count() == 7
    assert sorted(r.id for r in G.vertices(e).collect()) == [1, 2, 3, 5, 9]
    assert {r.id: r.out_degree for r in G.out_degrees(e).collect()} == {1: 1, 2: 3, 3: 3, 5: 1, 9: 0}
    adj = {r.id: r.neighbors for r in G.adjacency(e).collect()}
    assert adj == {1: [2], 2: [2, 3, 9], 3: [1, 2, 2], 5: [3], 9: []}
    s = G.graph_summary(e).first()
    assert (s.num_vertices, s.num_edges, s.num_dead_ends, s.max_id) == (5, 8, 1, 9)
    assert [r.id for r in G.dead_ends(e).collect()] == [9]
    sym = G.symmetrize(e)
    assert sym.count() == 16 and sym.distinct().count() == 11


def test_first_appearance_index_on_mixed(spark):
    rows = [("f", i + 1, s, d) for i, (s, d) in enumerate(MIXED)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, src bigint, dst bigint")
    idx = {r.id: r.idx for r in first_appearance_index(df).collect()}
    assert idx == {3: 0, 1: 1, 2: 2, 9: 3, 5: 4}


def test_single_steps_on_mixed(spark):
    e = edges_of(spark, MIXED, "long")
    flow = {r.id: r.inflow for r in R.inflow(e, R.uniform_ranks(e)).collect()}
    for k, v in {1: 1 / 15, 2: 2 / 5, 3: 4 / 15, 5: 0.0, 9: 1 / 15}.items():
        assert flow[k] == pytest.approx(v, abs=1e-15)
    leak = R.rank_leakage(R.inflow(e, R.uniform_ranks(e))).first()
    assert leak.retained == pytest.approx(0.68) and leak.leaked == pytest.approx(0.32)
    one = R.redistribute(R.inflow(e, R.uniform_ranks(e)))
    dist = R.rank_distance(R.uniform_ranks(e), one).first().l1
    assert dist == pytest.approx(0.589333333333, abs=1e-12)


def _brute_force_repair(edges, seed):
    """Draws computed directly with hashlib, one dead end at a time."""
    import hashlib
    from collections import Counter

    deg = Counter(s for s, _ in edges)
    sources = sorted(deg)
    total = sum(deg.values())
    dead = sorted({d for _, d in edges} - set(deg))
    out = {}
    for x in dead:
        ticket = int(hashlib.md5(f"{seed}:{x}".encode()).hexdigest()[:15], 16) % total
        lo = 0
        for s in sources:
            if lo <= ticket < lo + deg[s]:
                out[x] = s
                break
            lo += deg[s]
    return out


def test_read_and_write_text_edges(spark, scratch):
    e = spark.createDataFrame([("a b", "c"), ("x", "y"), ("bad\tid", "z"), ("p ", "q")], "src string, dst string")
    rejected = write_edges(e, f"{scratch}/edges")
    assert [(r.src, r.dst) for r in rejected.collect()] == [("bad\tid", "z")]
    write_edges(spark.createDataFrame([("m", "n")], "src string, dst string"), f"{scratch}/edges", mode="append")
    lines = read_line_files(spark, f"{scratch}/edges")
    back = {(r.src, r.dst) for r in parse_tab_lines(lines).collect()}
    assert back == {("a b", "c"), ("x", "y"), ("p ", "q"), ("m", "n")}


def test_line_numbers_across_splits(spark, scratch):
    path = f"{scratch}/big.txt"
    with open(path, "w") as fh:
        for i in range(1, 20001):
            fh.write(f"{i} {i + 1}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        lines = read_line_files(spark, path)
        rows = lines.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 20000
    assert all(r.value == f"{r.line_no} {r.line_no + 1}" for r in rows)


def test_rank_line_styles(spark, scratch):
    from linkrank.sources.text_files import rank_lines, write_rank_lines

    ranks = spark.createDataFrame([("a", 0.125), ("b", 1 / 3)], "id string, rank double")
    got = {r.id: r.line for r in rank_lines(ranks).collect()}
    assert got == {"a": "a has rank: 0.125000000.", "b": "b has rank: 0.333333333."}
    csv = {r.id: r.line for r in rank_lines(ranks, style="csv").collect()}
    assert csv["a"] == "a, 0.12500000000000000000"
    of = {r.id: r.line for r in rank_lines(ranks, style="rank_of", digits=3).collect()}
    assert of["b"] == "Rank of b = 0.333."
    write_rank_lines(ranks, f"{scratch}/lines")
    assert sorted(r.value for r in spark.read.text(f"{scratch}/lines").collect()) == sorted(got.values())
    with pytest.raises(ValueError):
        rank_lines(ranks, style="other")
