"""Find benchmark items that training documents contain, also in edited form.

Every run of a few words that an item shares with a document is a seed, however frequent it
is elsewhere.  Around the seeds, Smith-Waterman alignment scores how much of the item the
document repeats in order, with words changed, left out or put in between.  Only passages
with too few of the item's words to reach the least score are not aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tokens import gather_runs, text_slices
from linkrank.session import new_run_dir

RUN = 4
LEAST_SCORE = 0.5
# Items that are searched for in one pass over the documents; this bounds what tasks receive.
ITEMS_AT_ONCE = 20_000
# Seeds that a task looks at together; common phrases can give many for each document.
_SEEDS_AT_ONCE = 1_000_000
_MATCH, _MISS, _GAP = 2, -1, -1
_END = b"\xff"  # no byte of UTF-8
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def _word_ids(texts: list[str | None], vocabulary: dict[bytes, int]) -> np.ndarray:
    """Ids of all words, 0 for those not in the vocabulary, and -1 behind each text."""
    plain = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    words = (b" " + _END + b" ").join([*plain, b""]).translate(_PLAIN).split()
    return np.fromiter(map({**vocabulary, _END: -1}.get, words, repeat(0)), np.int64, len(words))


def _runs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit key of every run of known words."""
    known = ids > 0
    whole = np.ones(max(0, len(ids) - RUN + 1), bool)
    for k in range(RUN):
        whole &= known[k : k + len(whole)]
    starts = np.flatnonzero(whole)
    keys = np.zeros(len(starts), np.uint64)
    for k in range(RUN):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + ids[starts + k].astype(np.uint64)
    return starts, keys


def alignment_score(item: np.ndarray, passage: np.ndarray) -> float:
    """Best local alignment of word ids, as a share of the item's own score."""
    steps = np.arange(len(passage) + 1) * _GAP
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        ahead = np.maximum(row + _GAP, 0)
        ahead[1:] = np.maximum(ahead[1:], row[:-1] + np.where(passage == word, _MATCH, _MISS))
        row = np.maximum.accumulate(ahead - steps) + steps  # gaps within the passage
        best = max(best, int(row.max()))
    return best / (_MATCH * len(item)) if len(item) else 0.0


class _Index:
    """Word ids of some items and where their runs stand."""

    def __init__(self, items: list[tuple[int, str]]):
        self.numbers = [i for i, _ in items]
        words = [(t or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split() for _, t in items]
        self.vocabulary = {w: k for k, w in enumerate(sorted({w for x in words for w in x}), 1)}
        self.items = [np.array([self.vocabulary[w] for w in x], np.int64) for x in words]
        self.lengths = np.array([len(x) for x in self.items], np.int64)
        self.words = np.concatenate([*self.items, np.empty(0, np.int64)])
        places = [(int(key), k, int(at)) for k, x in enumerate(self.items) for at, key in zip(*_runs(x))]
        places.sort()
        self.keys = np.array([p[0] for p in places], np.uint64)
        self.item, self.at = (np.array([p[c] for p in places], np.int64) for c in (1, 2))

    def hits(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts of the runs that items share, and the first and last place of each in the index."""
        starts, keys = _runs(ids)
        first, last = (np.searchsorted(self.keys, keys, side) for side in ("left", "right"))
        shared = last > first
        return starts[shared], first[shared], last[shared]

    def may_reach(self, words: np.ndarray, items: np.ndarray, least_score: float) -> np.ndarray:
        """Whether enough of each item's words are among ``words``, in any order."""
        present = np.zeros(len(self.vocabulary) + 1, np.int64)
        present[words] = 1
        lengths = self.lengths[items]
        found = present[gather_runs(self.words, (np.cumsum(self.lengths) - self.lengths)[items], lengths)]
        return np.add.reduceat(found, np.cumsum(lengths) - lengths) >= least_score * lengths

    def passages(self, ids: np.ndarray, ends: np.ndarray, hits: list[np.ndarray], least_score: float) -> Iterator[tuple[int, int, int, float]]:
        """``(document's place, item's place, word position, score)`` of passages around seeds."""
        starts, first, last = hits
        n = last - first
        entry = np.repeat(last - np.cumsum(n), n) + np.arange(n.sum())
        begin = np.repeat(starts, n) - self.at[entry]
        item, document = self.item[entry], np.repeat(np.searchsorted(ends, starts), n)
        order = np.lexsort((begin, item, document))
        begin, item, document = begin[order], item[order], document[order]
        lengths = self.lengths[item]
        # Seeds that lie within an item's length of each other belong to one passage.
        new = np.ones(len(begin), bool)
        new[1:] = (np.diff(document) != 0) | (np.diff(item) != 0) | (np.diff(begin) > lengths[1:])
        bounds = np.append(np.flatnonzero(new), len(begin))
        of = document[bounds[:-1]]
        for d in np.unique(of):
            low, high = int(ends[d - 1]) + 1 if d else 0, int(ends[d])
            here = np.arange(*np.searchsorted(of, [d, d + 1]))
            for g in here[self.may_reach(ids[low:high], item[bounds[here]], least_score)]:
                a, b = bounds[g], bounds[g + 1]
                k, length = int(item[a]), int(lengths[a])
                # With more words put in than the item has, the score is under a half.
                passage = ids[max(low, begin[a] - length) : min(high, begin[b - 1] + 2 * length)]
                if np.isin(self.items[k], passage).sum() >= least_score * length:
                    yield int(d), k, max(0, int(begin[(a + b - 1) // 2]) - low), alignment_score(self.items[k], passage)

    def search(self, ids: np.ndarray, least_score: float) -> Iterator[tuple[int, int, int, float]]:
        """``(document's place, item, word position, score)`` of the best passage for each pair."""
        ends, hits = np.flatnonzero(ids == -1), self.hits(ids)
        part = np.cumsum(hits[2] - hits[1]) // _SEEDS_AT_ONCE
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for some in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
            for d, k, at, score in self.passages(ids, ends, [x[some] for x in hits], least_score):
                if score >= least_score and score > best.get((d, k), (0.0, 0))[0]:
                    best[d, k] = score, at
        for (d, k), (score, at) in best.items():
            yield d, self.numbers[k], at, score


def _search_block(rows: DataFrame, items: list[tuple[int, str]], least_score: float) -> DataFrame:
    index = rows.sparkSession.sparkContext.broadcast(_Index(items))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=4 << 20):
            ids = _word_ids(batch.column("text").to_pylist(), index.value.vocabulary)
            found = list(index.value.search(ids, least_score))
            place, item, at, score = zip(*found) if found else ([], [], [], [])
            longs = [pa.array(x, pa.int64()) for x in (item, at)]
            columns = [batch.column("doc_id").take(pa.array(place, pa.int64())), *longs, pa.array(score, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "first_word", "score"])

    return rows.mapInArrow(search, "doc_id long, item_id long, first_word long, score double")


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, least_score: float = LEAST_SCORE) -> DataFrame:
    """``doc_id, item_id, first_word, score`` for every document that repeats a benchmark item.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``.  ``score`` is 1 for
    a whole copy; ``first_word`` is about where it begins.  The benchmark is read in blocks
    of ``ITEMS_AT_ONCE`` items, each searched for in all documents.  Null and empty texts
    match nothing, nor do items of under ``RUN`` words.  Repeated rows of documents each
    give their pairs; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    items = items.distinct().orderBy("item_id", "text")
    found, at = None, 0
    while True:
        block = [tuple(r) for r in items.offset(at).limit(ITEMS_AT_ONCE).collect()]
        if found is None or block:
            part = _search_block(rows, block, least_score)
            found = part if found is None else found.unionByName(part)
        if len(block) < ITEMS_AT_ONCE:
            return found
        at += ITEMS_AT_ONCE


def reject_leaks(docs: DataFrame, benchmark: DataFrame, *, least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` without documents that repeat a benchmark item; rows without ``doc_id`` stay."""
    path = new_run_dir(docs.sparkSession, "leaks")
    found = find_leaks(docs, benchmark, least_score=least_score)
    found.select(F.col("doc_id").alias("_gone")).distinct().write.parquet(path)
    # Read back, the list has a known size, and Spark picks the join by it.
    gone = docs.sparkSession.read.schema("_gone long").parquet(path)
    return docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")
