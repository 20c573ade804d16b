"""Watermarked streams in many batches, with a stop in between, against plain loops.

The links and their times are made up for the tests.
"""

import datetime as dt
import os
import random

from linkrank.streaming.sinks import SmallestRowTable
from linkrank.streaming.sources import read_table_stream
from linkrank.streaming.timely_links import short_lived_links, unique_links

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
HOURS = lambda n: dt.timedelta(hours=n)
ARRIVALS = "arrival_id long, received_at timestamp, src_url string, dst_url string, seen_at timestamp"
CHANGES = "change_id long, src_url string, dst_url string, op string, changed_at timestamp, received_at timestamp"


def made_up_rows(seed, count):
    """Links of few pages over three weeks: most come soon, some late, some again."""
    draw = random.Random(seed)
    arrivals, changes = [], []
    for n in range(count):
        own = START + HOURS(draw.randrange(500))
        delay = HOURS(draw.choice([0, 0, 1, 5, 48, 49, 90]))
        ends = draw.choice("abc"), draw.choice(["x", "y", "", None])
        arrivals += [(own + delay, *ends, own)] + [(own + delay + HOURS(30), *ends, own)] * (n % 4 == 0)
        own = START + HOURS(draw.randrange(500))
        changes.append((n // 2 * 2, draw.choice("abc"), draw.choice(["x", "y", None]), draw.choice(["add", " REMOVE", "remove", "no"]), own, own + delay))
    arrivals = [(n, *row) for n, row in enumerate(sorted(arrivals, key=lambda r: r[0]))]
    return arrivals, sorted(changes, key=lambda r: r[5])


def write_parts(spark, rows, schema, folder, parts, of):
    """Write the given tenths of the rows as files, oldest first; a file source reads them by age."""
    for part in parts:
        some = rows[len(rows) * part // of : len(rows) * (part + 1) // of]
        spark.createDataFrame(some, schema).coalesce(1).write.mode("append").parquet(folder)
        for name in os.listdir(folder):
            path = os.path.join(folder, name)
            if os.stat(path).st_mtime > 2e6:
                os.utime(path, (1e6 + part, 1e6 + part))


def first_deliveries(arrivals):
    found = {}
    for number, received, src, dst, seen in arrivals:
        if dst and received - seen <= HOURS(48):
            found.setdefault((src, dst, seen), (number, received))
    return {(*key, *value) for key, value in found.items()}


def gone_soon(arrivals, changes):
    timely = [c for c in changes if c[2] and c[5] - c[4] <= HOURS(48)]
    came = {key[:3] for key in first_deliveries(arrivals)} | {(c[1], c[2], c[4]) for c in timely if c[3] == "add"}
    left = [(c[1], c[2], c[4]) for c in timely if c[3].strip().lower() == "remove"]
    found = set()
    for src, dst, at in came:
        times = [t for s, d, t in left if (s, d) == (src, dst) and at < t <= at + HOURS(24)]
        if times:
            found.add((src, dst, at, min(times)))
    return found


def as_utc(rows):
    utc = lambda v: v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v
    return {tuple(map(utc, row)) for row in rows}


def test_links_stay_unique_over_batches_and_a_stop(spark, scratch):
    arrivals, _ = made_up_rows(1, 300)
    folder, out = f"{scratch}/in", f"{scratch}/out"
    for parts in (range(3), range(3, 5)):
        write_parts(spark, arrivals, ARRIVALS, folder, parts, 5)
        found = unique_links(read_table_stream(spark, folder, max_files_per_trigger=1), out)
    rows = found.collect()
    assert as_utc(rows) == first_deliveries(arrivals) and len(rows) == len(as_utc(rows))
    aside = spark.read.parquet(f"{out}/set-aside-links").collect()
    assert {r.reason for r in aside} == {"late", "no target"}
    assert len(aside) == sum(not r[3] or r[1] - r[4] > HOURS(48) for r in arrivals)


def test_short_lived_links_over_batches_and_a_stop(spark, scratch):
    arrivals, changes = made_up_rows(2, 300)
    changes = [(n, *c[1:]) for n, c in enumerate(changes)]
    folders = f"{scratch}/arrivals", f"{scratch}/changes"
    # The arrivals run ahead of the changes.
    for ahead, behind in ((range(3), range(1)), (range(3, 4), range(1, 4))):
        write_parts(spark, arrivals, ARRIVALS, folders[0], ahead, 4)
        write_parts(spark, changes, CHANGES, folders[1], behind, 4)
        streams = [read_table_stream(spark, f, max_files_per_trigger=1) for f in folders]
        found = short_lived_links(*streams, f"{scratch}/out")
    expected = gone_soon(arrivals, changes)
    assert as_utc(found.collect()) == expected and len(expected) > 20


def test_compacting_keeps_rows_and_replayed_batches_change_nothing(spark, scratch):
    table = SmallestRowTable(spark, f"{scratch}/table", ["id"], "id long, n long")
    rows = lambda *pairs: spark.createDataFrame(pairs, "id long, n long")
    assert table.current().count() == 0
    table.compact()
    table.write_batch(rows((1, 5), (2, 2)), 0)
    table.write_batch(rows((1, 3), (2, 9)), 1)
    table.write_batch(rows((1, 3), (2, 9)), 1)
    expected = {(1, 3), (2, 2)}
    assert set(map(tuple, table.current().collect())) == expected
    table.compact()
    assert set(map(tuple, table.current().collect())) == expected
    later = SmallestRowTable(spark, f"{scratch}/table", ["id"], "id long, n long")
    later.write_batch(rows((3, 1), (1, 1)), 2)
    later.compact()
    assert set(map(tuple, later.current().collect())) == {(1, 1), (2, 2), (3, 1)}
