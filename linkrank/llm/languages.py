"""Tell the languages of texts, also where a text changes from one to another.

For every language, the model knows how often each run of three characters stands in its
words and which scripts its letters come from.  A word is scored for all languages that use
its script.  The best path through the words of a text pays a penalty for each change of
language, which keeps single odd words from breaking up a span (Viterbi).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tokens import text_slices

#: About how many examples of each language a model is fitted on.
EXAMPLES = 1_000
#: Runs of characters are counted by hash, in as many buckets for each language.
BUCKETS = 1 << 16
#: A language that writes a smaller share of its letters in a script doesn't use it.
LEAST_SHARE = 0.01
#: Cost of a change of language, in units of log likelihood.
SWITCH = 12.0
#: A single word speaks no louder against a language than this.
LEAST_SCORE = -4 * SWITCH
UNKNOWN = "und"

# First code point of each script range, and the script.
_SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other"), (0x0E00, "thai"),
    (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x1380, "other"),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"),
    (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
]
_STARTS = np.array([start for start, _ in _SCRIPTS])
_NAMES = sorted({name for _, name in _SCRIPTS})
_CODES = np.array([_NAMES.index(name) for _, name in _SCRIPTS])


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@dataclass
class Words:
    """The words (runs of letters) of some texts."""

    text: np.ndarray  # the text of each word
    start: np.ndarray  # its first character there
    length: np.ndarray
    script: np.ndarray  # that of its first letter
    first: np.ndarray  # place of its first run of three characters among all runs
    runs: np.ndarray  # buckets of the runs of three characters, spaces around words included


def read_words(texts: pa.Array) -> Words:
    """Words of every text in a row, in lower case; a null text has none."""
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    joined = pc.binary_join(pa.LargeListArray.from_arrays(pa.array([0, len(texts)], pa.int64()), texts), pa.scalar("\n", pa.large_string()))
    joined = "\n" + (joined[0].as_py() if len(texts) else "") + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    letter = _is_letter()[codes]
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    codes = np.where(letter, codes, 32)
    # The run around each letter: the characters before, at and after it.
    at = np.flatnonzero(letter)
    mixed = (codes[at - 1] * 0x9E3779B1 + codes[at]) * 0x85EBCA6B + codes[at + 1]
    runs = (mixed * 0xC2B2AE35 >> 15) & (BUCKETS - 1)
    begins = 1 + np.cumsum(lengths + 1) - (lengths + 1)
    text = np.searchsorted(begins, start, side="right") - 1
    script = _CODES[np.searchsorted(_STARTS, codes[start], side="right") - 1]
    return Words(text, start - begins[text], end - start, script, np.searchsorted(at, start), runs)


@dataclass
class LanguageModel:
    """Languages, the log likelihood of each run of characters in them, and the scripts they use."""

    languages: list[str]
    likelihood: np.ndarray  # buckets by languages
    uses: np.ndarray  # scripts by languages

    def score(self, words: Words) -> np.ndarray:
        """Log likelihood of every word in each language, relative to the best one.

        Languages that don't use the word's script are out, unless none does.
        """
        found = np.zeros((len(words.start), len(self.languages)))
        for k in range(len(self.languages) if len(found) else 0):
            found[:, k] = np.add.reduceat(self.likelihood[:, k][words.runs], words.first)
        uses = self.uses[words.script]
        uses |= ~uses.any(axis=1, keepdims=True)
        best = np.where(uses, found, -np.inf).max(axis=1, keepdims=True, initial=-np.inf)
        return np.where(uses, np.maximum(found - best, LEAST_SCORE), -np.inf)

    def label(self, words: Words) -> np.ndarray:
        """The language of every word on the best path through its text."""
        scores, n = self.score(words), len(words.start)
        path = np.zeros(n, np.int64)
        if not n:
            return path
        begins = np.flatnonzero(np.diff(words.text, prepend=-1))
        counts = np.diff(begins, append=n)
        # All texts go one word ahead at a time, the longest first, so those still going stay in front.
        order = np.argsort(-counts, kind="stable")
        begins, counts = begins[order], counts[order]
        going = np.searchsorted(-counts, -np.arange(counts[0]), side="left")
        best, came = np.zeros((len(begins), len(self.languages))), np.full(scores.shape, -1, np.int32)
        for step, some in enumerate(going):
            total = best[:some]
            if step:
                top = total.argmax(axis=1)
                switched = total[np.arange(some), top] - SWITCH
                came[begins[:some] + step] = np.where(total < switched[:, None], top[:, None], -1)
                np.maximum(total, switched[:, None], out=total)
            total += scores[begins[:some] + step]
        language = best.argmax(axis=1)
        for step in range(counts[0] - 1, -1, -1):
            some = begins[: going[step]] + step
            path[some] = now = language[: going[step]]
            before = came[some, now]
            language[: going[step]] = np.where(before < 0, now, before)
        return path


def fit_languages(examples: DataFrame) -> LanguageModel:
    """Fit a model on ``examples (doc_id, text, lang)``.

    A hash of ``doc_id`` chooses about ``EXAMPLES`` rows of each language, or all if it has
    fewer.  Rows without a language or text are left out.  The driver gets one count for each
    language and bucket at most.
    """
    labelled = examples.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # One row for each language.
    sizes = labelled.groupBy(F.col("lang").alias("_lang")).agg(F.count(F.lit(1)).alias("_size"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    chosen = labelled.join(F.broadcast(sizes), F.col("lang") == F.col("_lang")).where(draw * F.col("_size") < EXAMPLES)
    rows = chosen.select(F.col("lang").cast("string"), F.col("text").cast("string"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Behind the buckets of runs, each language counts the letters of its scripts.
        counts: dict[str, np.ndarray] = {}
        for batch in text_slices(batches):
            words, names = read_words(batch.column("text")), batch.column("lang").dictionary_encode()
            language = names.indices.to_numpy(zero_copy_only=False)[words.text]
            for k, name in enumerate(names.dictionary.to_pylist()):
                mine = language == k
                found = np.concatenate([
                    np.bincount(words.runs[np.repeat(mine, words.length)], minlength=BUCKETS),
                    np.bincount(words.script[mine], words.length[mine], len(_NAMES)).astype(np.int64),
                ])
                counts[name] = counts.get(name, 0) + found
        for name, found in counts.items():
            kept = np.flatnonzero(found)
            columns = [pa.array([name] * len(kept), pa.string()), pa.array(kept), pa.array(found[kept])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "bucket", "n"])

    counted = rows.mapInArrow(read, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counted.toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    total = np.zeros((BUCKETS + len(_NAMES), len(languages)))
    place = np.searchsorted(np.array(languages, object), table["lang"].to_numpy()) if languages else []
    total[table["bucket"].to_numpy(), place] = table["n"].to_numpy()
    runs, letters = total[:BUCKETS], total[BUCKETS:]
    likelihood = np.log((runs + 0.1) / (runs.sum(0) + 0.1 * BUCKETS)).astype(np.float32)
    return LanguageModel(languages, likelihood, letters >= np.maximum(1, LEAST_SHARE * letters.sum(0)))


def _spans(words: Words, path: np.ndarray) -> np.ndarray:
    """First words of the stretches of one language."""
    return np.flatnonzero(np.diff(words.text, prepend=-1) | np.diff(path, prepend=-1))


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, language, score, spans`` for every document ``(doc_id, text)``.

    ``spans`` lists ``start, end`` (characters) and ``language`` of each stretch in one language.
    ``language`` is the one with most letters (ties: the first by name) and ``score`` its share
    of all letters.  A text that is null or has no letter, and any text if the model knows no
    language, is ``und`` with score 0 and no spans.  Every row gives a row, repeated ones too;
    other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size for each language
    most = (16 << 20) // max(4, len(model.languages))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        names = pa.array([*known.languages, UNKNOWN], pa.string())
        for batch in text_slices(batches, most=most):
            words, texts = read_words(batch.column("text")), batch.num_rows
            path = known.label(words) if known.languages else np.zeros(len(words.start), np.int64)
            letters = np.zeros((texts, len(names)))
            np.add.at(letters, (words.text, path), words.length)
            total, winner = letters.sum(1), letters.argmax(1)
            empty = (total == 0) | (not known.languages)
            winner[empty] = len(names) - 1
            score = np.where(empty, 0.0, letters[np.arange(texts), winner] / np.maximum(total, 1))
            first = _spans(words, path) if known.languages else np.empty(0, np.int64)
            last = np.append(first[1:], len(path))[: len(first)] - 1
            ends = words.start[last] + words.length[last]
            columns = [pa.array(words.start[first], pa.int32()), pa.array(ends, pa.int32()), names.take(pa.array(path[first]))]
            places = np.searchsorted(words.text[first], np.arange(texts + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(
                pa.array(places), pa.StructArray.from_arrays(columns, ["start", "end", "language"])
            )
            found = [batch.column("doc_id"), names.take(pa.array(winner)), pa.array(score), lists]
            yield pa.RecordBatch.from_arrays(found, ["doc_id", "language", "score", "spans"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, language string, score double, spans array<struct<start: int, end: int, language: string>>"
    return rows.mapInArrow(label, schema)
