"""Pack token sequences of documents into training windows of equal length.

Karmarkar-Karp differencing over several windows: every piece starts as a partial
partition that fills one window, and the two partitions with the largest imbalance
merge, the fuller windows of one taking the emptier windows of the other.  The last
partition holds near-equal windows.  When one of them exceeds the capacity, the
group is divided again over one window more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tokens import encode_texts, text_slices

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Indices of ``sizes`` for each of ``windows`` windows with near-equal sums."""
    turn = count()
    # A partition lists its filled windows, fullest first; those it doesn't list are empty.
    heap = [(-n, next(turn), [(n, [i])]) for i, n in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, _, a), (_, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        shared = max(0, len(a) + len(b) - windows)
        # The emptiest filled windows of one meet the emptiest of the other crosswise.
        both = [(x + y, i + j) for (x, i), (y, j) in zip(a[len(a) - shared :], reversed(b[len(b) - shared :]))]
        merged = sorted(a[: len(a) - shared] + b[: len(b) - shared] + both, key=lambda w: -w[0])
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], next(turn), merged))
    return [members for _, members in heap[0][2]] if heap else []


def balanced_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Divide pieces of at most ``capacity`` into as few near-equal windows as hold them."""
    windows = -(-sum(sizes) // capacity)
    while True:
        found = _difference(sizes, windows)
        if all(sum(sizes[i] for i in members) <= capacity for members in found):
            return found
        windows += 1


def _cuts(n: int, capacity: int, longest: int) -> Iterator[tuple[int, int]]:
    """Start and length of a document's pieces: whole windows first, then short ones."""
    at = 0
    while at < n:
        length = capacity if n - at >= capacity else min(longest, n - at)
        yield at, length
        at += length


def _piece_batch(sequences: list[list[tuple]], ids_of: Iterator[int]) -> pa.RecordBatch:
    rows, sequence_ids, offsets = [], [], []
    for sequence in sequences:
        number, at = next(ids_of), 0
        for piece in sequence:
            rows.append(piece)
            sequence_ids.append(number)
            offsets.append(at)
            at += len(piece[2])
    lengths = np.array([len(r[2]) for r in rows], np.int64)
    bounds = np.concatenate([[0], np.cumsum(lengths * 4)]).astype(np.int32)
    ids = np.concatenate([r[2] for r in rows]).astype("<u4")
    binary = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
    longs = [pa.array(c, pa.int64()) for c in ([r[0] for r in rows], [r[1] for r in rows], lengths)]
    more = [pa.array(c, pa.int64()) for c in ([r[3] for r in rows], sequence_ids, offsets)]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([*longs, binary, *more], names)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    *,
    keeps_spaces: bool = True,
    capacity: int = 2048,
    longest_piece: int = 512,
    windows_at_once: int = 128,
    slack: int = 16,
) -> DataFrame:
    """Pieces of all documents ``(doc_id, text)``, laid out in windows of ``capacity`` ids.

    Each document's ids (with ``end_id`` behind them) are cut into whole windows and,
    for what is left, pieces of at most ``longest_piece`` ids.  A task packs the pieces
    of its own documents, ``windows_at_once`` windows at a time, so nothing is shuffled
    and memory is bounded.  Each such group leaves ``slack`` ids a window free, which
    lets the balanced windows fit; that and each task's last group are all the padding.

    Returns ``doc_id, start`` (the document's ids before the piece), ``length, ids``
    (little-endian unsigned 32-bit), ``doc_tokens, sequence_id, offset`` (the piece's
    place in its window).  A null or empty text is one piece with the end id; repeated
    ``doc_id`` values are packed as separate documents; an empty table gives no piece.
    Other columns are ignored.
    """
    room = windows_at_once * (capacity - slack)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = count(TaskContext.get().partitionId() << 40)
        group, filled = [], 0

        def balanced():
            windows = balanced_windows([len(p[2]) for p in group], capacity)
            return _piece_batch([[group[i] for i in members] for members in windows], ids_of)

        for batch in text_slices(batches, most=2 << 20):
            ids, lengths = encode_texts(tokenizer_path, batch.column(1), keeps_spaces, end_id)
            at, full = 0, []
            for doc_id, n in zip(batch.column(0).to_pylist(), lengths.tolist()):
                for start, length in _cuts(n, capacity, longest_piece):
                    piece = ids[at + start : at + start + length]
                    if length == capacity:
                        full.append([(doc_id, start, piece, n)])
                        continue
                    fits = min(length, room - filled)
                    group.append((doc_id, start, piece[:fits], n))
                    filled += fits
                    if filled == room:
                        yield balanced()
                        group, filled = [], 0
                    if fits < length:
                        group.append((doc_id, start + fits, piece[fits:], n))
                        filled += length - fits
                at += n
            if full:
                yield _piece_batch(full, ids_of)
        if group:
            yield balanced()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)
