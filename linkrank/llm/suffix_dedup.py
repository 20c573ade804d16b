"""Remove passages that an earlier document already has, found by sorting suffixes.

Suffixes are sorted by eight bytes at a time, and only those that still agree with another
one are sorted further.  Neighbours that agree over ``LENGTH`` bytes belong to the same
passage; all but the earliest document lose it.

Every string of ``LENGTH`` bytes is filed under the smallest hash of the short strings in it.
Equal strings get the same key, and strings that begin next to each other mostly share one,
so a key stands for a short slice of text.  Only slices whose key several documents have are
sent to be sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tokens import text_slices
from linkrank.session import num_partitions

LENGTH = 50
_SHORT = 16  # bytes of the strings whose smallest hash is the key; a power of two
_BASE = 0x9E3779B97F4A7C15
_MOST_SORTED = 4 << 20  # bytes of slices that are sorted at once


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _packed(docs: np.ndarray) -> bytes:
    """Document ids as steps from one to the next, byte by byte, which Spark compresses well."""
    return np.diff(docs, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.int64)[:, 0])


def slices_by_key(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, first and last start of every run of strings that share a key.

    ``text`` holds the bytes of several documents and ``ends`` where each of them ends.
    """
    if len(text) < LENGTH:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    keys, width, factor = text.astype(np.uint64) + np.uint64(1), 1, _BASE
    while width < _SHORT:
        keys = keys[:-width] * np.uint64(factor) + keys[width:]
        width, factor = 2 * width, factor * factor % 2**64
    keys ^= keys >> np.uint64(32)
    keys *= np.uint64(0xD6E8FEB86659FD93)
    keys ^= keys >> np.uint64(32)
    width, wanted = 1, LENGTH - _SHORT + 1
    while width < wanted:
        step = min(width, wanted - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width += step
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    inside = np.ones(len(keys), bool)
    for end in ends[:-1]:  # strings that reach into the next document don't count
        inside[max(0, end - LENGTH + 1) : end] = False
        if end < len(new):
            new[end] = True
    new[1:] |= inside[1:] != inside[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(keys)) - 1
    kept = inside[first]
    return keys[first[kept]], first[kept], last[kept]


def sort_suffixes(text: np.ndarray, suffixes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes by key and first ``LENGTH`` bytes, and which of them differ from the one before.

    Eight bytes are compared at a time, and only suffixes that still agree with another one
    go on to the next eight.
    """
    words, width = text.astype(np.uint64), 1
    while width < 8:
        words = words[:-width] << np.uint64(8 * width) | words[width:]
        width *= 2
    order = np.lexsort((words[suffixes], keys))
    key, word = keys[order], words[suffixes[order]]
    new = np.ones(len(order), bool)
    new[1:] = (key[1:] != key[:-1]) | (word[1:] != word[:-1])
    rows = np.arange(len(order))
    for depth in (*range(8, LENGTH - 8, 8), LENGTH - 8):
        alone = new[rows] & np.append(new[rows[1:]], True)
        rows = rows[~alone]
        group, word = np.cumsum(new[rows]), words[suffixes[order[rows]] + depth]
        moved = np.lexsort((word, group))
        order[rows], word = order[rows[moved]], word[moved]
        new[rows[1:]] |= word[1:] != word[:-1]
    return order, new


def repeated_starts(texts: list[bytes], keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each start of ``LENGTH`` bytes in the slices: its slice, its place there, and
    whether a slice with the same key and a smaller document has the same bytes."""
    if not texts:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
    text = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    counts = lengths - LENGTH + 1
    slice_of = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(slice_of)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.repeat(np.cumsum(lengths) - lengths, counts) + place
    order, new = sort_suffixes(text, at, keys[slice_of])
    firsts = np.flatnonzero(new)
    doc = docs[slice_of[order]]
    earliest = np.minimum.reduceat(doc, firsts)
    repeated = np.zeros(len(order), bool)
    repeated[order] = doc > np.repeat(earliest, np.diff(np.append(firsts, len(doc))))
    return slice_of, place, repeated


def copies_of_slices(texts: list[bytes], keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which slices an earlier document has as a whole, and which need their suffixes sorted.

    Slices come sorted by document within their key.  A passage that very many documents
    share is sorted once, not once for each of them.
    """
    first: dict[bytes, int] = {}
    owner = np.fromiter((first.setdefault(t, i) for i, t in enumerate(texts)), np.int64, len(texts))
    copied = docs > docs[owner]
    rest = np.flatnonzero(~copied)
    _, group, size = np.unique(keys[rest], return_inverse=True, return_counts=True)
    return copied, rest[size[group] > 1]


def _joined(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    texts = [_bytes(t) for t in batch.column("text").to_pylist()]
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def _shared_keys(rows: DataFrame, parts: int) -> DataFrame:
    """``doc_id, keys`` of the keys that more than one document has; a few may be needless."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in text_slices(batches):
            keys, docs = [], []
            for batch in text_slices(iter([whole]), most=1 << 19):
                text, bounds = _joined(batch)
                key, first, _ = slices_by_key(text, bounds[1:])
                keys.append(key)
                docs.append(batch.column("doc_id").to_numpy()[np.searchsorted(bounds, first, side="right") - 1])
            key, doc = np.concatenate(keys), np.concatenate(docs)
            part = (key % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[order], np.arange(parts + 1))
            # Half a key is enough to sort out nearly all that stand alone.
            short, doc = (key[order] >> np.uint64(32)).astype(np.uint32), doc[order]
            cut = lambda x, pack: pa.array([pack(x[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
            columns = [pa.array(np.arange(parts, dtype=np.int32)), cut(short, np.ndarray.tobytes), cut(doc, _packed)]
            yield pa.RecordBatch.from_arrays(columns, ["part", "keys", "docs"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[tuple[bytes, bytes]]] = {}
        for batch in batches:
            for part, keys, docs in zip(*(c.to_pylist() for c in batch.columns)):
                found.setdefault(part, []).append((keys, docs))
        for pieces in found.values():
            keys = np.frombuffer(b"".join(k for k, _ in pieces), np.uint32)
            docs = np.concatenate([_unpacked(d) for _, d in pieces])
            if not len(keys):
                continue
            order = np.lexsort((docs, keys))
            keys, docs = keys[order], docs[order]
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            sizes = np.diff(np.append(starts, len(keys)))
            shared = np.repeat(docs[starts] != docs[starts + sizes - 1], sizes)
            shared[1:] &= (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])
            columns = [pa.array(docs[shared]), pa.array(keys[shared].view(np.int32))]
            for batch in pa.table(columns, ["doc_id", "key"]).to_batches(1 << 16):
                yield batch

    filed = rows.mapInArrow(file, "part int, keys binary, docs binary").repartition(parts, "part")
    return filed.mapInArrow(compare, "doc_id long, key int").groupBy("doc_id").agg(F.collect_list("key").alias("keys"))


def _cut_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, most=1 << 19):
        text, bounds = _joined(batch)
        key, first, last = slices_by_key(text, bounds[1:])
        row = np.searchsorted(bounds, first, side="right") - 1
        wanted = batch.column("keys")  # null for documents that share nothing
        of = np.repeat(np.arange(len(wanted)), pc.fill_null(pc.list_value_length(wanted), 0).to_numpy(zero_copy_only=False))
        known = np.unique(of << 32 | wanted.flatten().to_numpy().view(np.uint32).astype(np.int64))
        kept = np.isin(row << 32 | (key >> np.uint64(32)).astype(np.int64), known)
        key, first, last, row = key[kept], first[kept], last[kept], row[kept]
        data = text.tobytes()
        columns = [pa.array(key.view(np.int64)), batch.column("doc_id").take(pa.array(row)), pa.array(first - bounds[row])]
        slices = pa.array([data[a : b + LENGTH] for a, b in zip(first.tolist(), last.tolist())], pa.binary())
        yield pa.RecordBatch.from_arrays([*columns, slices], ["key", "doc_id", "first", "slice"])


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans to remove, from slices that come sorted by key and document.

    A span is one number: its start times 2^32, plus its length.
    """
    names = ["key", "doc_id", "first", "slice"]
    kept = None  # slices of the last key that brought new strings
    for batch in text_slices(batches, "slice", _MOST_SORTED):
        table = pa.Table.from_batches([batch.select(names)])
        table = table if kept is None else pa.concat_tables([kept, table])
        key, doc, first = (table[c].to_numpy() for c in names[:3])
        texts = table["slice"].to_pylist()
        copied, sorted_ = copies_of_slices(texts, key, doc)
        slice_of, place, repeated = repeated_starts([texts[i] for i in sorted_], key[sorted_], doc[sorted_])
        slice_of = sorted_[slice_of]
        new = ~copied
        new[sorted_] = False
        new[slice_of[~repeated]] = True
        kept = table.filter(pa.array(new & (key == key[-1])))
        slice_of, place = slice_of[repeated], place[repeated]
        begins = np.ones(len(place), bool)
        begins[1:] = (np.diff(slice_of) != 0) | (np.diff(place) != 1)
        a = np.flatnonzero(begins)
        b = np.append(a[1:], len(place))[: len(a)] - 1
        whole = np.flatnonzero(copied)
        of = np.concatenate([slice_of[a], whole])
        begin = np.concatenate([place[a], np.zeros(len(whole), np.int64)])
        end = np.concatenate([place[b] + LENGTH, [len(texts[i]) for i in whole]]).astype(np.int64)
        columns = [doc[of], first[of] + begin << 32 | end - begin]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "span"])


def _cut_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        texts = [_bytes(t) for t in batch.column("text").to_pylist()]
        spans, kept = [], []
        for text, found in zip(texts, batch.column("found").to_pylist()):
            merged: list[list[int]] = []
            for span in sorted(found or ()):
                start, end = span >> 32, (span >> 32) + (span & 0xFFFFFFFF)
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            edges = [0, *[x for span in merged for x in span], len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append([{"start": a, "end": b} for a, b in merged])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        columns = [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "spans", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, spans, kept`` for every document ``(doc_id, text)``.

    A byte goes if it lies in a string of ``LENGTH`` UTF-8 bytes that also begins in a document
    with a smaller ``doc_id``.  ``spans`` lists the removed runs as ``start, end``, and ``kept``
    is what remains; a cut may fall within a character.  Null and empty texts have 0 bytes.
    Rows without ``doc_id`` stay whole and remove nothing elsewhere; ``doc_id`` must be unique
    otherwise.  Other columns are ignored.
    """
    parts = num_partitions(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Keys are much smaller than texts, and fewer partitions give each document fewer partial lists.
    shared = _shared_keys(rows.where("doc_id is not null"), -(-parts // 4))
    # Both joins keep all documents, so Spark shuffles the texts once for the two.
    slices = rows.join(shared, "doc_id", "left").mapInArrow(_cut_slices, "key long, doc_id long, first long, slice binary")
    sorted_slices = slices.repartition(parts, "key").sortWithinPartitions("key", "doc_id")
    spans = sorted_slices.mapInArrow(_find_repeats, "doc_id long, span long")
    found = spans.groupBy("doc_id").agg(F.collect_list("span").alias("found"))
    return rows.join(found, "doc_id", "left").mapInArrow(
        _cut_documents, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    )
