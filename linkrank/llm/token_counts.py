"""Token counts of documents under a unigram vocabulary, without writing tokens.

A word's tokens are those of its best segmentation: the pieces whose scores add up to
the most.  The distinct words of a batch go through a trie in sorted order.  The best
score up to each character is computed once for all words that share the characters so
far, and the count at a word's end serves all its occurrences.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tokens import text_slices

WORD_START = "▁"
_SCORE = ""  # key of a piece's score in the vocabulary's own trie


def piece_trie(pieces: dict[str, int]) -> dict:
    """Nested dictionaries by character; the node where a piece ends holds its score."""
    root: dict = {}
    for piece, score in pieces.items():
        node = root
        for c in piece:
            node = node.setdefault(c, {})
        node[_SCORE] = score
    return root


def count_tokens(words: list[str], trie: dict, unknown: int) -> list[int]:
    """Tokens in the best segmentation of each of the sorted ``words``.

    A character without a piece costs one token and ``unknown`` for each of its UTF-8
    bytes.  Among equal scores, the segmentation with fewer tokens counts.
    """
    # Along the trie's current path: best score and its tokens, and the pieces under way.
    best, tokens, open_pieces = [0], [0], [[]]
    counts, before = [], ""
    for word in words:
        at, most = 0, min(len(word), len(before))
        while at < most and word[at] == before[at]:
            at += 1
        del best[at + 1 :], tokens[at + 1 :], open_pieces[at + 1 :]
        for i in range(at, len(word)):
            c = word[i]
            size = len(c.encode("utf-8", "surrogatepass"))
            score, n, under_way = best[i] + size * unknown, tokens[i] + size, []
            for start, node in (*open_pieces[i], (i, trie)):
                if (node := node.get(c)) is None:
                    continue
                under_way.append((start, node))
                if (gain := node.get(_SCORE)) is not None:
                    gain += best[start]
                    if gain > score or gain == score and tokens[start] + 1 < n:
                        score, n = gain, tokens[start] + 1
            best.append(score)
            tokens.append(n)
            open_pieces.append(under_way)
        counts.append(tokens[-1])
        before = word
    return counts


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> tuple[dict, int]:
    """The trie of a SentencePiece vocabulary and the score of an unknown byte.

    The file orders its pieces from frequent to rare.  By Zipf's law, a piece's
    log-probability falls with the logarithm of its rank; scores are thousandths.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    usual = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    usual.sort(key=lambda i: -model.get_score(i))
    total = math.log(math.log(len(usual)) + 0.5772)
    score = lambda rank: -round(1000 * (math.log(rank) + total))
    return piece_trie({model.id_to_piece(i): score(k) for k, i in enumerate(usual, 1)}), 2 * score(len(usual))


def token_counts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id, n_words, n_tokens`` for every document ``(doc_id, text)``.

    Words are what white space separates; each begins with the vocabulary's mark for a
    word start.  Null and empty texts have no words and no tokens.  Every row gives a
    row, repeated or not; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, unknown = load_vocabulary(vocabulary_path)
        for batch in text_slices(batches):
            texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
            split = pc.utf8_split_whitespace(texts)
            words = pc.drop_null(split.flatten()).dictionary_encode()
            known = words.dictionary.to_pylist()
            order = sorted(range(len(known)), key=known.__getitem__)
            counts = np.zeros(len(known) + 1, np.int64)
            counts[order] = count_tokens([WORD_START + known[i] if known[i] else "" for i in order], trie, unknown)
            codes = words.indices.to_numpy(zero_copy_only=False)
            sums = np.concatenate([[0], np.cumsum(counts[codes])])
            sizes = np.concatenate([[0], np.cumsum(np.array([*map(bool, known), False])[codes])])
            offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
            columns = [batch.column("doc_id"), pa.array(np.diff(sizes[offsets])), pa.array(np.diff(sums[offsets]))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(count, "doc_id long, n_words long, n_tokens long")
