"""Find licence notices in texts through a positional index of rare licence words.

Every template has a key phrase that must stand in the text word for word.  Of its
words, the two with the highest IDF over the corpus are indexed with their positions.
A file's rare licence words are looked up there, their positions give places where the
template could begin, and places that both words agree on are compared with the phrase
and with the whole template.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII letters and digits and everything beyond ASCII, in lower case.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A licence notice: its label, its words and the phrase among them that must be there."""

    label: str
    text: str
    key: str

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def key_at(self) -> int:
        """Position of the key phrase's first word."""
        return len(self.text[: f" {self.text} ".index(f" {self.key} ")].split())


# Short phrases that name a licence; each is its own key.
PHRASES = [
    Template("mit", "under the mit license", "under the mit license"),
    Template("apache-2", "apache license version 2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
]

# Opening sentences of the licences' own notices.
NOTICES = [
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software "
        "and associated documentation files",
        "permission is hereby granted free of charge",
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted "
        "provided that the following conditions are met",
        "redistribution and use in source and binary forms",
    ),
    Template(
        "gpl",
        "you can redistribute it and or modify it under the terms of the gnu general public license "
        "as published by the free software foundation",
        "gnu general public license",
    ),
    Template(
        "mpl-2",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        "mozilla public license",
    ),
    Template(
        "apache-2",
        "you may not use this file except in compliance with the license",
        "except in compliance with the license",
    ),
]


def _words(text: Column) -> Column:
    # Lower case beyond ASCII neither splits nor joins words.
    return F.regexp_extract_all(F.lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit(WORD), 0)


def _strings(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def rare_words(docs: DataFrame, templates: list[Template]) -> dict[str, list[str]]:
    """The one or two key words of each template that the fewest texts hold, by key phrase."""
    vocabulary = sorted({w for t in templates for w in t.key.split()})
    held = F.explode(F.array_intersect(_words(F.col("text")), _strings(vocabulary)))
    # At most one row for each word of the templates.
    texts = dict(docs.select(held.alias("word")).groupBy("word").count().collect())
    rank = lambda w: (texts.get(w, 0), w)
    return {t.key: sorted(set(t.key.split()), key=rank)[:2] for t in templates}


def _places(template: Template, rare: list[str]) -> Column:
    """Word positions where the template begins, as far as its key phrase is there."""
    key = template.key.split()

    def starts(word: str) -> Column:
        """Beginnings of the key phrase that the word's positions allow."""
        at = [i for i, w in enumerate(key) if w == word]
        found = F.transform(F.filter("rare", lambda x: x["word"] == word), lambda x: x["at"])
        return F.flatten(F.transform(found, lambda p: F.transform(F.array(*map(F.lit, at)), lambda i: p - i)))

    agreed = F.array_distinct(starts(rare[0]))
    for word in rare[1:]:
        agreed = F.array_intersect(agreed, starts(word))
    here = lambda p: F.transform(_strings(key), lambda w, i: F.get("words", p + i).eqNullSafe(w))
    verified = F.filter(agreed, lambda p: F.forall(here(p), lambda same: same))
    return F.transform(verified, lambda p: p - F.lit(template.key_at))


def _likeness(template: Template, places: Column) -> Column:
    """Largest share of the template's words that stand in their place."""
    same = lambda p: F.filter(
        F.transform(_strings(template.words), lambda w, i: F.get("words", p + i).eqNullSafe(w)), lambda x: x
    )
    return F.array_max(F.transform(places, lambda p: F.size(same(p)) / F.lit(float(len(template.words)))))


def scan_licenses(docs: DataFrame, *, least_likeness: float = 0.6) -> DataFrame:
    """Licence labels and places of every text of ``docs (doc_id, text)``.

    Returns ``doc_id, n_words, phrase_places`` (sorted word positions where a short phrase
    begins), ``phrase_labels, labels`` (sorted and distinct; those of notices too) and
    ``score``, the share of words of the best template that are in their place (0 if
    there is none).  A notice counts with its key phrase and ``least_likeness`` of its
    words.  Null and empty texts have no words.  Every row gives a row; other columns
    are ignored.
    """
    templates = PHRASES + NOTICES
    rare = rare_words(docs, templates)
    looked_up = _strings(sorted({w for words in rare.values() for w in words}))
    words = docs.select("doc_id", _words(F.col("text")).alias("words"))
    placed = F.transform("words", lambda w, i: F.when(F.array_contains(looked_up, w), F.struct(w.alias("word"), i.alias("at"))))
    found = words.withColumn("rare", F.array_compact(placed))
    found = found.withColumns({f"places_{k}": _places(t, rare[t.key]) for k, t in enumerate(templates)})
    found = found.withColumns({f"like_{k}": _likeness(t, F.col(f"places_{k}")) for k, t in enumerate(templates)})

    def labels(some: range) -> Column:
        named = [F.when(F.col(f"like_{k}") >= least_likeness, F.lit(templates[k].label)) for k in some]
        return F.array_sort(F.array_distinct(F.array_compact(F.array(*named))))

    short = range(len(PHRASES))
    return found.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.array_sort(F.flatten(F.array(*[F.col(f"places_{k}") for k in short]))).alias("phrase_places"),
        labels(short).alias("phrase_labels"),
        labels(range(len(templates))).alias("labels"),
        F.coalesce(F.greatest(*[F.col(f"like_{k}") for k in range(len(templates))]), F.lit(0.0)).alias("score"),
    )
