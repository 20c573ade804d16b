"""Compress rows of token ids with an adaptive context-mixing range coder.

Ids are cut into blocks that start with a fresh model, so each block can be decoded
alone.  The model mixes three predictions: the id that last followed the two ids
before (order 2), the id that last followed the one before (order 1), and how often
each range of 256 ids occurred so far (order 0).  How far the first two are trusted is
learned for each pair of their confidences.  All blocks of a call go through the model
side by side, one array element each.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 2048
MOST_IDS = 1 << 16
_BITS = 12  # probabilities are multiples of 1 / 4096
_TOTAL = 1 << _BITS
_SLOTS = 256  # remembered contexts of each order in a block
_REFRESH = 32  # steps between two updates of the probabilities
_LOW = np.uint64(1 << 32)
_WORD = np.uint64(32)
_B = np.uint64(_BITS)
_BYTE = np.uint64(8)


class _Model:
    """Predictions for the next id of each block."""

    def __init__(self, blocks: int):
        # Tables hold the same entry of all blocks side by side.
        self.blocks, self.row = blocks, np.arange(blocks)
        self.last = np.zeros(blocks, np.int64)
        self.before = np.zeros(blocks, np.int64)
        # A remembered id, times 4, plus a confidence of 0 to 3; for order 2 and order 1.
        self.memory = [np.zeros(_SLOTS * blocks, np.int32) for _ in range(2)]
        self.outcomes = np.repeat(np.array([1, 1, 6], np.int32), 16 * blocks)
        self.ranges = np.repeat(1 + 64 // np.arange(1, 257), blocks).astype(np.int32)
        self.step = 0

    def predict(self) -> None:
        if self.step % _REFRESH == 0:
            n = self.outcomes.reshape(3, -1)
            shares = 1 + n[:2] * (_TOTAL - 3) // n.sum(0)
            self.first_share = shares[0].astype(np.uint64)
            self.both_share = shares.sum(0).astype(np.uint64)
            n = self.ranges.reshape(256, -1)
            starts = np.zeros((257, self.blocks), np.uint64)
            np.cumsum(1 + n * (_TOTAL - 256) // n.sum(0), axis=0, out=starts[1:])
            starts[256] = _TOTAL
            self.range_starts = starts.reshape(-1)
        self.step += 1
        mixed = self.last * 40503
        hashes = (mixed + self.before * 30011) >> 3, mixed >> 3
        self.slots = [(h & (_SLOTS - 1)) * self.blocks + self.row for h in hashes]
        self.entries = [m[s] for m, s in zip(self.memory, self.slots)]
        self.guesses = [e >> 2 for e in self.entries]
        trust = ((self.entries[0] & 3) * 4 + (self.entries[1] & 3)) * self.blocks + self.row
        self.trust = trust
        self.first, self.both = self.first_share[trust], self.both_share[trust]

    def learn(self, ids: np.ndarray, outcome: np.ndarray) -> None:
        """``outcome``: 0 if the order-2 guess was right, else 1 for order 1, else 2."""
        self.outcomes[self.trust + outcome * (16 * self.blocks)] += 4
        self.ranges[(ids >> 8) * self.blocks + self.row] += 8
        for memory, slot, entry, guess in zip(self.memory, self.slots, self.entries, self.guesses):
            right, trust = guess == ids, entry & 3
            kept = np.where(right, entry + (trust < 3), entry - 1)
            memory[slot] = np.where(right | (trust > 0), kept, ids * 4)
        self.before, self.last = self.last, ids


def encode_ids(ids: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The blocks of ``ids`` one after the other, the bytes and the CRC-32 of each."""
    if len(ids) and int(ids.max()) >= MOST_IDS:
        raise ValueError(f"ids must be below {MOST_IDS}")
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return b"", np.empty(0, np.int64), np.empty(0, np.int64)
    steps = min(BLOCK, len(ids))
    table = np.zeros(blocks * steps, np.int64)
    table[: len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(blocks, steps).T)
    model, row = _Model(blocks), np.arange(blocks)
    low, width = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    words, written = np.zeros((steps + 3, blocks), np.uint32), np.zeros(blocks, np.int64)
    for now in table:
        model.predict()
        outcome = np.where(model.guesses[0] == now, 0, np.where(model.guesses[1] == now, 1, 2))
        unit = width >> _B
        start = np.where(outcome == 0, np.uint64(0), np.where(outcome == 1, model.first, model.both))
        end = np.where(outcome == 0, model.first, np.where(outcome == 1, model.both, np.uint64(_TOTAL)))
        moved, width = unit * start, unit * (end - start)
        # An id that no guess has: its range of 256 ids, then its place there.
        plain, at = outcome == 2, (now >> 8) * blocks + row
        unit, start = width >> _B, model.range_starts[at]
        place = unit * (model.range_starts[at + blocks] - start) >> _BYTE
        moved += np.where(plain, unit * start + place * (now & 255).astype(np.uint64), np.uint64(0))
        width = np.where(plain, place, width)
        low += moved
        carried = np.flatnonzero(low < moved)
        back = written[carried] - 1
        while len(carried):
            words[back, carried] += 1
            on = words[back, carried] == 0
            carried, back = carried[on], back[on] - 1
        out = width < _LOW
        words[written, row] = low >> _WORD  # a word that isn't due yet is written again later
        written += out
        shift = np.where(out, _WORD, np.uint64(0))
        low, width = low << shift, width << shift
        model.learn(now, outcome)
    words[written, row], words[written + 1, row] = low >> _WORD, low & np.uint64(2**32 - 1)
    parts = [w[: n + 2].astype("<u4").tobytes() for w, n in zip(words.T, written)]
    return b"".join(parts), np.array([len(p) for p in parts]), np.array([zlib.crc32(p) for p in parts])


def decode_ids(payload: bytes, sizes: np.ndarray, checksums: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that :func:`encode_ids` wrote; a damaged block raises ``ValueError``."""
    blocks, steps = len(sizes), min(BLOCK, n)
    if not blocks:
        return np.empty(0, np.uint32)
    ends = np.cumsum(sizes)
    view = memoryview(payload)
    for k, (size, end, checksum) in enumerate(zip(sizes, ends, checksums)):
        if zlib.crc32(view[end - size : end]) != checksum:
            raise ValueError(f"block {k} of token ids is damaged")
    words = np.concatenate([np.frombuffer(payload, "<u4"), np.zeros(2, np.uint32)]).astype(np.uint64)
    at = (ends - sizes) // 4
    code, at = words[at] << _WORD | words[at + 1], at + 2
    model, row = _Model(blocks), np.arange(blocks)
    width = np.full(blocks, 2**64 - 1, np.uint64)
    table = np.empty((steps, blocks), np.uint32)
    last = len(words) - 1
    for now in table:
        model.predict()
        unit = width >> _B
        share = np.minimum(code // unit, np.uint64(_TOTAL - 1))
        outcome = (share >= model.first).astype(np.int64) + (share >= model.both)
        start = np.where(outcome == 0, np.uint64(0), np.where(outcome == 1, model.first, model.both))
        end = np.where(outcome == 0, model.first, np.where(outcome == 1, model.both, np.uint64(_TOTAL)))
        code, width = code - unit * start, unit * (end - start)
        plain = outcome == 2
        unit = width >> _B
        share = np.minimum(code // np.maximum(unit, np.uint64(1)), np.uint64(_TOTAL - 1))
        found = row
        for half in (128, 64, 32, 16, 8, 4, 2, 1):
            found = found + half * blocks * (model.range_starts[found + half * blocks] <= share)
        start = model.range_starts[found]
        place = unit * (model.range_starts[found + blocks] - start) >> _BYTE
        rest = code - unit * start
        inside = np.minimum(rest // np.maximum(place, np.uint64(1)), np.uint64(255))
        literal = ((found // blocks) << 8) + inside.astype(np.int64)
        ids = np.where(plain, literal, np.where(outcome == 0, model.guesses[0], model.guesses[1]))
        code = np.where(plain, rest - place * inside, code)
        width = np.where(plain, place, width)
        out = width < _LOW
        shift = np.where(out, _WORD, np.uint64(0))
        code, width = code << shift | np.where(out, words[np.minimum(at, last)], np.uint64(0)), width << shift
        at += out
        now[:] = ids
        model.learn(ids, outcome)
    return np.ascontiguousarray(table.T).reshape(-1)[:n]
