"""Compare a Spark DataFrame with the rows of a DuckDB statement."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = [
    "crawl_links",
    "id_lines",
    "title_lines",
    "link_changes",
    "rank_snapshots",
    "rank_runs",
    "link_arrivals",
    "orders",
    "lineitem",
]


def duckdb_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp) or hasattr(v, "tzinfo") and hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _sort_key(row):
    return tuple((0, "") if x is None else (1, repr(x) if isinstance(x, float) else str(x)) for x in row)


def compare(df, con, sql: str, rel: float = 1e-9, abs_tol: float = 1e-12):
    """Return a list of differences (empty when equal).

    Rows are matched after sorting by their non-float columns; floats must
    agree within ``rel`` relative or ``abs_tol`` absolute error.
    """
    cols = df.columns
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    exp_rel = con.sql(sql)
    exp = [tuple(_norm(x) for x in r) for r in exp_rel.fetchall()]
    problems = []
    if len(exp_rel.columns) != len(cols):
        return [f"columns {cols} against {exp_rel.columns}"]
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} against {len(exp)}")
    float_cols = {i for i, r in enumerate(got[:1] + exp[:1]) for i in []}
    for rows in (got, exp):
        for r in rows:
            for i, x in enumerate(r):
                if isinstance(x, float):
                    float_cols.add(i)

    def key(r):
        return _sort_key([x for i, x in enumerate(r) if i not in float_cols])

    got.sort(key=key)
    exp.sort(key=key)
    for a, b in zip(got, exp):
        for i, (x, y) in enumerate(zip(a, b)):
            if i in float_cols and x is not None and y is not None:
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    problems.append(f"{cols[i]}: {x} against {y} in {a}")
            elif x != y:
                problems.append(f"{cols[i]}: {x!r} against {y!r} in {a}")
        if len(problems) > 10:
            break
    return problems
