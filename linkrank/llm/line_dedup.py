"""Remove lines that repeat an earlier line, exactly or with a few words changed.

Lines are compared as word sequences; an edit changes a word, puts one in or leaves one out.
Lines of 5 words up to ``LONG`` may differ by one edit, longer ones by one in 20 words.

Two lines are within one edit exactly when leaving out at most one word of each can make
them equal.  So every short line gives the hashes of all its variants with one word left
out, equal variants meet in a join, and the earliest line of each meeting stays.  Most lines
have no near copy and would send their variants for nothing.  One edit cannot touch both the
beginning and the end of a line, so only lines that share a beginning or an end with another
one take part.

Long lines within their bound share a run of 13 words at least.  Of every such run, the
part with the least hash is a mark, so these lines meet at a mark.  Each line is compared
with the earliest one at each of its marks, and if that is no near copy, with all earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.tokens import gather_runs, text_slices
from linkrank.session import new_run_dir, work_root

LEAST_FUZZY_WORDS = 5  # an edit may touch one word in five at most, so shorter lines allow none
LONG = 40  # from here on the bound grows with the length
_WORDS_AN_EDIT = 20
_MARK_WORDS = 6  # with the least of 8 neighbours, this finds every shared run of 13 words
_SLICE = 4 << 20  # bytes of text that a task splits into words at a time
_WORDS_AT_ONCE = 100_000
_BASE, _ODD = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93  # odd numbers for hashes modulo 2 ** 64
_WHOLE = -1  # place of a variant that leaves nothing out


def _lines(text: str | None) -> list[list[bytes]]:
    return [line.split() for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n")]


def variants(words: list[bytes]) -> list[int]:
    """Hash of the line itself, then of the line without each of its words."""
    line = b"".join(xxhash.xxh64_digest(w) for w in words)
    digest = xxhash.xxh64_intdigest
    return [digest(line), *[digest(line[:at] + line[at + 8 :]) for at in range(0, len(line), 8)]]


def marks(words: list[bytes]) -> tuple[list[int], int]:
    """Hashes of some runs of words, and a sketch in which one edit changes two bits at most."""
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    runs = np.zeros(len(words) - _MARK_WORDS + 1, np.uint64)
    for k in range(_MARK_WORDS):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(runs)]
    for step in (1, 2, 4):
        runs = np.minimum(runs[:-step], runs[step:])
    return np.unique(runs).tolist(), int(np.bitwise_xor.reduce(np.uint64(1) << (hashes & np.uint64(63))))


def most_edits(n: int) -> int:
    """Edits by which a line of ``n`` words may differ from a longer or equally long one."""
    return min(n // LEAST_FUZZY_WORDS, max(1, n // _WORDS_AN_EDIT))


def within_edits(a: list, b: list, most: int) -> bool:
    """True if at most ``most`` words changed, put in or left out make ``a`` into ``b``."""
    # An edit takes one word of ``a`` away at most.
    if abs(len(b) - len(a)) > most or len(set(a).difference(b)) > most:
        return False
    # How far in ``a`` the lines can be matched when ``b`` is ahead by ``shift`` words.
    reached: dict[int, int] = {}
    for edits in range(most + 1):
        before, reached = reached, {}
        for shift in range(-edits, edits + 1):
            at = max(before.get(shift, -1) + 1, before.get(shift - 1, 0), before.get(shift + 1, -1) + 1)
            at = min(max(at, -shift), len(a), len(b) - shift)
            while at < len(a) and at + shift < len(b) and a[at] == b[at + shift]:
                at += 1
            reached[shift] = at
        if reached.get(len(b) - len(a), -1) >= len(a):
            return True
    return False


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** k`` for ``k`` below ``n``, modulo 2 ** 64."""
    found = np.full(n, base, np.uint64)
    found[:1] = 1
    return np.cumprod(found, dtype=np.uint64)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_ODD)
    return hashes ^ (hashes >> np.uint64(29))


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    found = [np.empty(0, np.uint64)]
    for at in range(0, len(starts), _WORDS_AT_ONCE):
        start, size = starts[at : at + _WORDS_AT_ONCE], (ends - starts)[at : at + _WORDS_AT_ONCE]
        first = np.cumsum(size) - size
        place = np.arange(size.sum()) - np.repeat(first, size)
        value = (data[place + np.repeat(start, size)] + np.uint64(1)) * _powers(_BASE, int(size.max()))[place]
        found.append(_mixed(np.add.reduceat(value, first)))
    return np.concatenate(found)


class _LineTable:
    """All lines with words of a column of texts, as arrays.

    ``row`` and ``line`` say where a line stands, ``first`` and ``size`` which of the words are its own.
    Words end at the white space of ``bytes.split``.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        blank = (data == 32) | ((data >= 9) & (data <= 13))
        filled = np.diff(offsets) > 0
        before, after = np.roll(blank, 1), np.roll(blank, -1)
        before[offsets[:-1][filled]] = after[offsets[1:][filled] - 1] = True
        starts, ends = np.flatnonzero(~blank & before), np.flatnonzero(~blank & after) + 1
        breaks = np.flatnonzero(data == 10)
        row = np.searchsorted(offsets, starts, "right") - 1
        line = np.searchsorted(breaks, starts) - np.searchsorted(breaks, offsets)[row]
        new = np.ones(len(starts), bool)
        new[1:] = (np.diff(row) != 0) | (np.diff(line) != 0)
        self.first = np.flatnonzero(new)
        self.size = np.diff(self.first, append=len(starts))
        self.row, self.line = row[self.first], line[self.first].astype(np.int32)
        weighted = _word_hashes(data, starts, ends) * _powers(_BASE, len(starts))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighted, dtype=np.uint64)])
        self._shifts = _powers(pow(_BASE, -1, 1 << 64), len(starts) + 1)
        self.key = self.runs(self.first, self.size)

    def runs(self, first: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Hashes of runs of ``size`` words each; equal runs have equal hashes wherever they stand."""
        return _mixed((self._sums[first + size] - self._sums[first]) * self._shifts[first])

    def ends(self, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the beginnings and ends of lines, and whose they are; lines within one edit share one."""
        first, size = self.first[of], self.size[of]
        found = []
        # The length is the same for lines of n and n + 1 words in at least one of two ways.
        for half in (size // 2, (size - 1) // 2):
            part = 1 << np.log2(half).astype(np.int64)
            found += [self.runs(first, part), ~self.runs(first + size - part, part)]
        return np.concatenate(found), np.tile(of, len(found))

    def marks(self, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least hash around every run of words in lines, and whose it is."""
        least = self.runs(np.arange(max(0, len(self._sums) - _MARK_WORDS)), _MARK_WORDS)
        for step in (1, 2, 4):
            least = np.minimum(least[:-step], least[step:])
        places = self.size[of] - _MARK_WORDS - 6
        owner = np.repeat(of, places)
        found = gather_runs(least, self.first[of], places)
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
        return found[new], owner[new]


def _signed(values: np.ndarray | list[int]) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, most=_SLICE):
        lines = _LineTable(batch.column("text"))
        columns = [batch.column("doc_id").take(pa.array(lines.row)), pa.array(lines.line), _signed(lines.key)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "key"])


def _read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of parts of the lines, of which near copies share at least one."""
    for batch in text_slices(batches, most=_SLICE):
        lines = _LineTable(batch.column("text"))
        once = np.sort(np.unique(lines.key, return_index=True)[1])
        size = lines.size[once]
        # A line of LONG words can be one edit from a shorter one.
        parts, of = lines.ends(once[(size >= LEAST_FUZZY_WORDS) & (size <= LONG)])
        more, of_more = lines.marks(once[size >= LONG])
        keys = lines.key[np.concatenate([of, of_more])]
        yield pa.RecordBatch.from_arrays([_signed(np.concatenate([parts, more])), _signed(keys)], ["part", "key"])


def _sharing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys that have a part in common with another key; rows come sorted by part and key."""
    last = np.empty((2, 0), np.int64)
    for batch in batches:
        part, key = np.hstack([last, [batch.column(c).to_numpy() for c in ("part", "key")]])
        last = np.array([part[-1:], key[-1:]])
        meet = np.flatnonzero((part[1:] == part[:-1]) & (key[1:] != key[:-1]))
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(key[np.append(meet, meet + 1)]))], ["key"])


def _pick_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, most=_SLICE):
        rows = []
        for doc_id, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "wanted"))):
            lines = _lines(text)
            rows += [(w["key"], doc_id, w["line"], b" ".join(lines[w["line"]])) for w in wanted]
        key, doc, line, words = zip(*rows) if rows else ([], [], [], [])
        columns = [pa.array(key, pa.int64()), pa.array(doc, pa.int64()), pa.array(line, pa.int32())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(words, pa.binary())], ["key", "doc_id", "line", "words"])


def _emit_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_slices(iter([whole]), "words", 1 << 20):
            lines = [w.split() for w in batch.column("words").to_pylist()]
            found = [variants(w) if len(w) <= LONG else [] for w in lines]
            row = np.repeat(np.arange(len(found)), [len(v) for v in found])
            place = np.concatenate([np.arange(_WHOLE, len(v) - 1, dtype=np.int32) for v in found])
            columns = [_signed([h for v in found for h in v]), pa.array(place)]
            columns += [batch.column(c).take(pa.array(row)) for c in ("doc_id", "line")]
            yield pa.RecordBatch.from_arrays(columns, ["variant", "place", "doc_id", "line"])


def _emit_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "words", _SLICE):
        lines = [w.split() for w in batch.column("words").to_pylist()]
        found = [marks(w) if len(w) >= LONG else ([], 0) for w in lines]
        row = pa.array(np.repeat(np.arange(len(found)), [len(m) for m, _ in found]))
        of_lines = [batch.column("key"), batch.column("doc_id"), batch.column("line")]
        of_lines += [_signed([s for _, s in found]), pa.array([len(w) for w in lines], pa.int32())]
        columns = [_signed([h for m, _ in found for h in m]), *(c.take(row) for c in of_lines)]
        yield pa.RecordBatch.from_arrays(columns, ["mark", "key", "doc_id", "line", "sketch", "size"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "words", _SLICE):
        pairs = zip(batch.column("words").to_pylist(), batch.column("earlier").to_pylist())
        split = [(a.split(), b.split()) for a, b in pairs]
        near = [within_edits(a, b, most_edits(min(len(a), len(b)))) for a, b in split]
        yield batch.filter(pa.array(near, pa.bool_())).select(["key"])


def _alike(marked: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs of long lines and earlier ones in ``others`` at the same mark, if sketch and length allow."""
    pairs = marked.join(others.select("mark", F.col("line").alias("other")), "mark")
    most = F.greatest(F.lit(1), F.floor(F.least("line.size", "other.size") / _WORDS_AN_EDIT))
    at, earlier = (F.struct(f"{c}.doc_id", f"{c}.line") for c in ("line", "other"))
    differ = F.bit_count(F.col("line.sketch").bitwiseXOR(F.col("other.sketch")))
    close = (differ <= 2 * most) & (F.abs(F.col("line.size") - F.col("other.size")) <= most)
    return pairs.where((earlier < at) & close).select(at.alias("at"), earlier.alias("earlier")).distinct()


def _near_repeats(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """Keys of lines that are a few edits at most from an earlier line."""
    spark = docs.sparkSession
    parts = docs.mapInArrow(_read_parts, "part long, key long").repartition("part").sortWithinPartitions("part", "key")
    suspects = firsts.join(parts.mapInArrow(_sharing, "key long").distinct(), "key", "left_semi")
    wanted = suspects.groupBy("first.doc_id").agg(F.collect_list(F.struct("first.line", "key")).alias("wanted"))
    path = new_run_dir(spark, "similar-lines")
    picked = docs.join(wanted, "doc_id").mapInArrow(_pick_lines, "key long, doc_id long, line int, words binary")
    picked.write.parquet(path)
    lines = spark.read.parquet(path)
    place = F.struct("doc_id", "line")
    same, all_of = Window.partitionBy("variant", "place"), Window.partitionBy("variant")
    # The same word left out on both sides: that word was changed.  Left out on one side only:
    # that word was put in.
    changed = F.when(F.col("place") != _WHOLE, F.min("at").over(same))
    added = F.when(F.col("place") != _WHOLE, F.min(F.when(F.col("place") == _WHOLE, F.col("at"))).over(all_of))
    removed = F.when(F.col("place") == _WHOLE, F.min(F.when(F.col("place") != _WHOLE, F.col("at"))).over(all_of))
    emitted = lines.mapInArrow(_emit_variants, "variant long, place int, doc_id long, line int")
    met = emitted.select("variant", "place", place.alias("at")).withColumn("earlier", F.least(changed, added, removed))
    pairs = met.where("earlier < at").groupBy("at").agg(F.min("earlier").alias("earlier"))
    texts = lines.select(place.alias("at"), "key", "words")
    other = texts.select(F.col("at").alias("earlier"), F.col("words").alias("earlier_words"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts, "at").join(other, "earlier")
        return both.select("key", "words", F.col("earlier_words").alias("earlier")).mapInArrow(_verify, "key long")

    path = new_run_dir(spark, "line-marks")
    found = lines.mapInArrow(_emit_marks, "mark long, key long, doc_id long, line int, sketch long, size int")
    found.write.parquet(path)
    marked = spark.read.parquet(path).select("mark", "key", F.struct("doc_id", "line", "sketch", "size").alias("line"))
    earliest = marked.groupBy("mark").agg(F.min("line").alias("line"))
    near = confirmed(pairs.unionByName(_alike(marked, earliest))).distinct().checkpoint()
    rest = marked.join(near, "key", "left_anti")
    return near.unionByName(confirmed(_alike(rest, marked)).distinct())


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, lines``: sorted 0-based numbers of each document's lines that should go.

    ``docs`` has ``doc_id, text``.  A line goes if an equal line, or one within
    :func:`most_edits` of the shorter one's words, stands earlier by ``doc_id`` and line number; spacing doesn't count.  Lines without words
    stay, and those of under ``LEAST_FUZZY_WORDS`` words go for equal lines only.  Documents that lose nothing have no row.  Rows without ``doc_id`` take no part,
    and rows with the same ``doc_id`` count as one document.
    """
    work_root(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    lines = rows.mapInArrow(_read_lines, "doc_id long, line int, key long").checkpoint()
    firsts = lines.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("first")).checkpoint()
    near = _near_repeats(rows, firsts).withColumn("near", F.lit(True))
    judged = lines.join(firsts.join(near, "key", "left"), "key")
    gone = judged.where("near or struct(doc_id, line) <> first")
    return gone.groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("lines"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines of :func:`repeated_lines`; all rows and columns stay."""
    gone = repeated_lines(docs).select(F.col("doc_id").alias("_doc"), F.col("lines").alias("_gone"))
    joined = docs.join(gone, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, gone in zip(batch.column("text").to_pylist(), batch.column("_gone").to_pylist()):
                if gone:
                    drop = set(gone)
                    text = "\n".join(x for k, x in enumerate(text.split("\n")) if k not in drop)
                texts.append(text)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["_gone"])

    return joined.mapInArrow(cut, docs.schema)
