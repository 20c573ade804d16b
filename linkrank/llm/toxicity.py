"""Predict several toxicity categories of documents with a chain of linear models.

Each category has a logistic model over hashed words and word beginnings.  The models
stand in a chain: a later one also gets the probabilities of the earlier categories.
In training these come from models that have not seen the document (out of fold), so the
later model learns how far to trust them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tokens import text_slices

BUCKETS = 1 << 18
#: Bound on the labelled documents that the models are fitted on.
MOST_EXAMPLES = 8_000
#: Features of a model: those whose share differs most between the two labels.
MOST_FEATURES = 500
FOLDS = 3
_STEMS = (4, 5)
_STEPS = 100
# Standard errors by which a feature's share must differ, so that chance finds don't count.
_LEAST_EVIDENCE = 4.0
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~"


def text_features(texts: pa.Array, useful: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of every text in a row, and where each text's features begin.

    With ``useful`` (a flag for each bucket), words without a useful feature are left out.
    """
    lower = pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    split = pc.utf8_split_whitespace(lower)
    words = split.flatten().dictionary_encode()
    bucket = lambda s, seed: xxhash.xxh32_intdigest(s, seed) % BUCKETS
    plain = [w.strip(_MARKS) for w in words.dictionary.to_pylist()]
    table = np.column_stack(
        [np.fromiter((bucket(w[:n], n or 0) for w in plain), np.int64, len(plain)) for n in (None, *_STEMS)]
    )
    offsets = split.offsets.to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    codes = words.indices.to_numpy(zero_copy_only=False)
    if useful is not None:
        kept = useful[table].any(axis=1)[codes]
        row, codes = row[kept], codes[kept]
    # Words repeat within a text; leave repeats out before their features are looked up.
    row, codes = np.divmod(np.unique(row * max(1, len(table)) + codes), max(1, len(table)))
    row, features = np.divmod(np.unique(row[:, None] * BUCKETS + table[codes]), BUCKETS)
    return features, np.searchsorted(row, np.arange(len(texts) + 1))


def _sums(weights: np.ndarray, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(weights[features])])
    return total[bounds[1:]] - total[bounds[:-1]]


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Link:
    """One model of the chain: weights of features and of the earlier categories, and a bias."""

    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def predict(self, features: np.ndarray, bounds: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return _probability(_sums(self.weights, features, bounds) + earlier @ self.earlier + self.bias)


def fit_link(features: np.ndarray, bounds: np.ndarray, earlier: np.ndarray, target: np.ndarray) -> Link:
    """Logistic regression over the most telling features, by steps that adapt to each weight."""
    row = np.repeat(np.arange(len(target)), np.diff(bounds))
    n = np.array([max(1, (target == 0).sum()), max(1, (target == 1).sum())])
    held = np.array([np.bincount(features[target[row] == k], minlength=BUCKETS) for k in (0, 1)])
    share = (held.sum(0) + 1) / (n.sum() + 2)
    telling = np.abs(held[1] / n[1] - held[0] / n[0]) / np.sqrt(share * (1 - share) * (1 / n).sum())
    telling[held.sum(0) < 3] = 0
    kept = telling >= max(np.partition(telling, -MOST_FEATURES)[-MOST_FEATURES], _LEAST_EVIDENCE)
    used, chosen = kept[features], np.flatnonzero(kept)
    features, row = np.searchsorted(chosen, features[used]), row[used]
    bounds = np.searchsorted(row, np.arange(len(target) + 1))
    link = Link(np.zeros(len(chosen)), np.zeros(earlier.shape[1]), 0.0)
    seen, seen_earlier, seen_bias = np.full(len(chosen), 1e-6), np.full(earlier.shape[1], 1e-6), 1e-6
    importance = 0.5 / n[target.astype(int)]
    for _ in range(_STEPS):
        error = (link.predict(features, bounds, earlier) - target) * importance
        slope = np.bincount(features, error[row], len(chosen)) + 1e-5 * link.weights
        seen += slope**2
        link.weights -= 0.1 * slope / np.sqrt(seen)
        slope = earlier.T @ error
        seen_earlier += slope**2
        link.earlier -= 0.1 * slope / np.sqrt(seen_earlier)
        seen_bias += error.sum() ** 2
        link.bias -= 0.1 * error.sum() / np.sqrt(seen_bias)
    weights = np.zeros(BUCKETS, np.float32)
    weights[chosen] = link.weights
    link.weights = weights
    return link


def _rows(features: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    parts = [features[bounds[i] : bounds[i + 1]] for i in rows]
    return np.concatenate([np.empty(0, np.int64), *parts]), np.cumsum([0, *map(len, parts)])


def fit_chain(features: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> list[Link]:
    """A model for each column of ``labels`` (examples by categories, 0 or 1)."""
    n, categories = labels.shape
    fold = np.arange(n) % FOLDS
    earlier, chain = np.zeros((n, 0)), []
    for c in range(categories):
        target = labels[:, c].astype(float)
        chain.append(fit_link(features, bounds, earlier, target))
        if c + 1 < categories:
            unseen = np.zeros(n)
            for k in range(FOLDS):
                train, rest = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
                link = fit_link(*_rows(features, bounds, train), earlier[train], target[train])
                unseen[rest] = link.predict(*_rows(features, bounds, rest), earlier[rest])
            earlier = np.column_stack([earlier, unseen])
    return chain


def predict_chain(chain: list[Link], texts: pa.Array) -> np.ndarray:
    """Probabilities, texts by categories."""
    useful = np.any([link.weights != 0 for link in chain], axis=0)
    features, bounds = text_features(texts, useful)
    found = np.zeros((len(texts), 0))
    for link in chain:
        found = np.column_stack([found, link.predict(features, bounds, found)])
    return found


def fit_toxicity(examples: DataFrame, categories: list[str]) -> list[Link]:
    """Fit a chain on ``examples`` (``doc_id, text`` and a 0/1 column for each category).

    At most ``MOST_EXAMPLES`` examples are used, chosen by a hash of ``doc_id``.  Examples
    without a label count as 0.  Without examples, every probability is one half.
    """
    flags = [F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(c) for c in categories]
    chosen = examples.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_EXAMPLES).select("doc_id", "text", *flags)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            features, bounds = text_features(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(features, pa.int32()))
            columns = [batch.column("doc_id"), lists, *[batch.column(c) for c in categories]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "features", *categories])

    schema = "doc_id long, features array<int>, " + ", ".join(f"`{c}` int" for c in categories)
    table = chosen.mapInArrow(read, schema).toArrow().combine_chunks().sort_by("doc_id")
    lists = table["features"].combine_chunks()
    bounds = np.cumsum([0, *pc.list_value_length(lists).to_pylist()])
    labels = np.column_stack([table[c].to_numpy() for c in categories])
    return fit_chain(lists.flatten().to_numpy().astype(np.int64), bounds, labels)


def score_toxicity(docs: DataFrame, chain: list[Link]) -> DataFrame:
    """``doc_id, scores array<double>``: each document's probability of every category.

    Null and empty texts are scored by the categories' base rates.  Every row gives a row;
    other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(chain)  # of fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = predict_chain(sent.value, batch.column("text"))
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(scores) + 1) * len(sent.value), pa.int32()), pa.array(scores.reshape(-1))
            )
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "scores"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(score, "doc_id long, scores array<double>")


def reject_toxic(docs: DataFrame, chain: list[Link], *, category: int = -1, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose probability of the chosen category is below ``least``."""
    sent = docs.sparkSession.sparkContext.broadcast(chain)  # of fixed size

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=8 << 20):
            yield batch.filter(pa.array(predict_chain(sent.value, batch.column("text"))[:, category] < least))

    return docs.mapInArrow(keep, docs.schema)
