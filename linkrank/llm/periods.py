"""Find stretches of a text that repeat the same words over and over.

A dictionary of basic factors gives equal names to equal stretches of 1, 2, 4, ... words;
each name is the pair of names of the two halves.  Where a stretch of ``2^j`` words comes
again at most twice its length later, the step to its successor proposes a period.  Inside a
run, neighbouring places have the same step, so they form a progression that spans the run.
Progressions are extended to both sides as far as the words allow, and repeats go.

Names are only kept for places whose stretch occurs twice or more.  Texts seldom repeat
more than a few words, so the longer lengths cost next to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tokens import text_slices

_SLICE = 4 << 20
FOUND = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _repeated(places: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose name occurs again, and new, dense names for them."""
    _, dense, counts = np.unique(names, return_inverse=True, return_counts=True)
    kept = counts[dense] > 1
    return places[kept], dense[kept]


def _successor_steps(places: np.ndarray, names: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose stretch comes again within ``reach`` words, ascending, and the steps to there."""
    order = np.argsort(names, kind="stable")  # places stay ascending within a name
    steps = np.diff(places[order])
    near = np.flatnonzero((names[order][1:] == names[order][:-1]) & (steps <= reach))
    found, steps = places[order[near]], steps[near]
    order = np.argsort(found)
    return found[order], steps[order]


def _same_until(words: np.ndarray, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
    """How many words from ``a`` and ``b`` on, going ``way`` (1 or -1), are the same."""
    length, active, window = np.zeros(len(a), np.int64), np.arange(len(a)), 8
    last = len(words) - 1
    while len(active):
        offsets = length[active][:, None] + np.arange(window)
        x, y = a[active][:, None] + way * offsets, b[active][:, None] + way * offsets
        inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) <= last)
        same = inside & (words[np.clip(x, 0, last)] == words[np.clip(y, 0, last)])
        whole = same.all(axis=1)
        length[active] += np.where(whole, window, same.argmin(axis=1))
        active = active[whole]
        window = min(2 * window, max(8, (1 << 20) // max(1, len(active))))
    return length


def word_runs(words: np.ndarray, shortest: int, times: int) -> np.ndarray:
    """Rows ``start, length, period`` of all runs in a row of word numbers, by start, then period.

    A run is as long as its smallest period allows, has ``shortest`` words or more and holds
    the period ``times`` (3 or more) times.
    """
    # A stretch of this length and its successor fit into every run with a period up to it.
    first = 1 << max(0, (2 * shortest // 3).bit_length() - 1)
    places, names = _repeated(np.arange(len(words)), words)
    length, found = 1, [np.empty((0, 3), np.int64)]
    while len(places):
        if length >= first:
            at, steps = _successor_steps(places, names, 2 * length)
            # Neighbouring places with one step are a progression; its first place stands for it.
            starts = np.flatnonzero(np.diff(at, prepend=-2) - 1 | np.diff(steps, prepend=0))
            at, steps = at[starts], steps[starts]
            before = _same_until(words, at - 1, at + steps - 1, -1)
            after = _same_until(words, at, at + steps, 1)
            found.append(np.column_stack([at - before, steps, before + after + steps]))
        # The name of a stretch twice as long is the pair of its halves' names.
        second = np.searchsorted(places, places + length)
        second[second == len(places)] = 0
        both = places[second] == places + length
        pairs = names[both] * np.int64(len(places) + 1) + names[second[both]]
        places, names = _repeated(places[both], pairs)
        length *= 2
    runs = np.unique(np.concatenate(found), axis=0)[:, [0, 2, 1]]
    return runs[runs[:, 1] >= np.maximum(shortest, times * runs[:, 2])]


def _dropped(runs: np.ndarray, n: int) -> np.ndarray:
    """Flags of the words that a run holds after its first period."""
    marks = np.zeros(n + 1, np.int64)
    np.add.at(marks, runs[:, 0] + runs[:, 2], 1)
    np.add.at(marks, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(marks[:-1]) > 0


def find_periodic_runs(docs: DataFrame, *, shortest: int = 24, times: int = 3) -> DataFrame:
    """Runs of every document ``(doc_id, text)`` and its text with each run cut to one period.

    Words stand between ASCII white space.  ``runs`` lists ``start`` (word number from 0),
    ``length`` and ``period`` of every stretch of at least ``shortest`` words that repeats its
    first ``period`` words ``times`` (3 or more) times or more, as far as it goes, by start, then
    period.  ``collapsed`` has all words that no run holds after its first period, with single
    spaces between.  A null or empty text has no words.  Every row gives a row, repeated ones
    too; other columns are ignored.
    """
    if times < 3:
        raise ValueError("times must be 3 or more")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=_SLICE):
            texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
            split = pc.ascii_split_whitespace(texts)
            given = split.flatten()
            filled = np.asarray(pc.greater(pc.binary_length(given), 0).to_numpy(zero_copy_only=False), bool)
            bounds = np.concatenate([[0], np.cumsum(filled)])[split.offsets.to_numpy() - split.offsets[0].as_py()]
            given = given.filter(pa.array(filled))
            coded = given.dictionary_encode()
            numbers = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            # Every document numbers its words apart from the others', so no run leaves it.
            document = np.repeat(np.arange(len(texts)), np.diff(bounds))
            runs = word_runs(numbers + document * len(coded.dictionary), shortest, times)
            kept = ~_dropped(runs, len(numbers))
            kept_bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
            lists = pa.LargeListArray.from_arrays(pa.array(kept_bounds), given.filter(pa.array(kept)))
            within = document[runs[:, 0]]
            runs[:, 0] -= bounds[within]
            structs = pa.StructArray.from_arrays([pa.array(c) for c in runs.T.copy()], ["start", "length", "period"])
            places = np.searchsorted(within, np.arange(len(texts) + 1)).astype(np.int32)
            columns = [
                batch.column("doc_id"),
                pa.array(np.diff(bounds)),
                pa.ListArray.from_arrays(pa.array(places), structs),
                pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, FOUND)
