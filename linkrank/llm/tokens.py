"""Token ids of many texts at once, through a ``tokenizers`` vocabulary file.

Texts repeat their words far more often than they bring new ones, so a batch is
cut at single spaces, each distinct piece is encoded once by the library, and the
ids are put together again by position.  A cut is only made where the library's own
splitting never joins characters of both sides, so the ids equal those of the
whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A space beside other white space belongs to a longer run of white space.
_RUNS_OF_WHITE = r"[\s\x0b\x{85}\x{1c}-\x{1f}\pZ] | [\s\x0b\x{85}\x{1c}-\x{1f}\pZ]"
_PIECES_A_CALL = 20_000
_WORDS_A_RUN = 200
# Bound on the pieces whose ids a worker keeps (some 150 MB).
_MOST_KNOWN = 1_000_000


class _Vocabulary:
    """A tokenizer and the ids of the pieces that this Python worker met so far."""

    def __init__(self, path: str, keeps_spaces: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Which ids begin with a space; byte-level vocabularies spell it so.
        self.opens = np.zeros(self.tokenizer.get_vocab_size() if keeps_spaces else 0, bool)
        if keeps_spaces:
            self.opens[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.lengths = np.empty(0, np.uint32), np.empty(0, np.int64)

    def encode(self, pieces: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of the pieces in runs of calls, and how many belong to each piece."""
        ids, lengths = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for at in range(0, len(pieces), _PIECES_A_CALL):
            batch = pieces[at : at + _PIECES_A_CALL]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(lengths[-1].sum())))
        return ids, lengths

    def encode_words(self, words: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Like :meth:`encode`, for pieces with one space, in front, and no white space at the end.

        The library takes long texts at less cost than many short ones, so runs of words are
        encoded as one text each and cut again in front of every id that begins with a space.
        """
        ids, lengths = [], []
        for at in range(0, len(words), _PIECES_A_CALL):
            batch = words[at : at + _PIECES_A_CALL]
            runs = ["".join(batch[k : k + _WORDS_A_RUN]) for k in range(0, len(batch), _WORDS_A_RUN)]
            found = np.concatenate(self.encode(runs)[0])
            starts = np.flatnonzero(self.opens[found])
            if len(starts) == len(batch):
                ids.append(found)
                lengths.append(np.diff(starts, append=len(found)))
            else:  # an added token of the vocabulary took a space away
                more_ids, more_lengths = self.encode(batch)
                ids += more_ids
                lengths += more_lengths
        return ids, lengths

    def places(self, pieces: list[str]) -> np.ndarray:
        """Where ``lengths`` has each of the distinct ``pieces``; new ones are encoded first."""
        if len(self.known) > _MOST_KNOWN:
            self.forget()
        new, words = [p for p in pieces if p not in self.known], []
        if len(self.opens):
            words = [p for p in new if p[:1] == " " and not p[-1].isspace()]
            new = [p for p in new if p[:1] != " " or p[-1].isspace()]
        self.known.update(zip(chain(words, new), range(len(self.known), len(self.known) + len(words) + len(new))))
        (ids, lengths), (more_ids, more_lengths) = self.encode_words(words), self.encode(new)
        self.ids = np.concatenate([self.ids, *ids, *more_ids])
        self.lengths = np.concatenate([self.lengths, *lengths, *more_lengths])
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))


_load = lru_cache(maxsize=2)(_Vocabulary)


def gather_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[s:s+n]`` of every start and length, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    places = np.repeat(starts - ends + lengths, lengths)
    places += np.arange(total)
    return values[places]


def encode_texts(path: str, texts: pa.Array, keeps_spaces: bool, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of every text followed by ``end_id``: all ids in a row, and the count of each text.

    ``keeps_spaces`` says whether the vocabulary puts a space in front of a word
    into the word's token (byte-level vocabularies) or drops white space.
    A null text counts as empty.
    """
    vocabulary = _load(path, keeps_spaces)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    whole = np.zeros(len(texts), bool)
    if keeps_spaces:
        whole = np.asarray(pc.match_substring_regex(texts, _RUNS_OF_WHITE + r"|\x00").to_numpy(zero_copy_only=False), bool)
        split = pc.split_pattern(pc.replace_substring(pc.if_else(pa.array(whole), "", texts), " ", "\0 "), "\0")
    else:
        split = pc.split_pattern(texts, " ")
    pieces = split.flatten().dictionary_encode()
    places = vocabulary.places(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
    # After the known pieces come the end of a text and the texts encoded as a whole.
    end = len(vocabulary.lengths)
    more_ids, more_lengths = vocabulary.encode([texts[int(i)].as_py() for i in np.flatnonzero(whole)])
    ids = np.concatenate([vocabulary.ids, np.array([end_id], np.uint32), *more_ids])
    lengths = np.concatenate([vocabulary.lengths, [1], *more_lengths])
    starts = np.cumsum(lengths) - lengths
    offsets = split.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    order = np.insert(places[pieces.indices.to_numpy(zero_copy_only=False)], offsets[1:], end)
    bounds = offsets + np.arange(len(offsets))
    # The single empty piece of a text encoded as a whole gives way to its own ids.
    order[bounds[:-1][whole]] = end + 1 + np.arange(int(whole.sum()))
    taken = lengths[order]
    counts = np.add.reduceat(taken, bounds[:-1]) if len(texts) else np.empty(0, np.int64)
    return gather_runs(ids, starts[order], taken), counts


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``most`` bytes of text at most, one row at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.take(pa.array(np.arange(at, to)))  # a copy: some text functions misread a slice
            at = to
