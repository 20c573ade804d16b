"""Document fingerprints by consistent weighted sampling.

A text's terms are its words, weighted by how often they occur.  For each sample, every
term gets gamma-distributed draws that depend on nothing but the term; they turn its
weight into a value, and the smallest value of the text is its sample.  Two texts have
equal samples with a probability equal to their generalised Jaccard similarity: the sum
of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLES = 32
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _uniform(bits: Column, width: int) -> Column:
    """The lowest ``width`` bits as a number between 0 and 1."""
    return (bits.bitwiseAND(F.lit((1 << width) - 1)) + F.lit(0.5)) / F.lit(float(1 << width))


def _sample(term: Column, log_weight: Column, number: int) -> Column:
    """The term's value in sample ``number``; smaller for larger weights."""
    one, two = F.xxhash64(term, F.lit(2 * number)), F.xxhash64(term, F.lit(2 * number + 1))
    shape = -F.log(_uniform(one, 21) * _uniform(F.shiftrightunsigned(one, 21), 21))
    shift = _uniform(F.shiftrightunsigned(one, 42), 22)
    scale = -F.log(_uniform(two, 32) * _uniform(F.shiftrightunsigned(two, 32), 32))
    level = F.floor(log_weight / shape + shift)
    return F.log(scale) - shape * (level - shift + F.lit(1.0))


def signatures(texts: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """``keys`` and ``signature array<int>`` of every text that has words.

    ``texts`` has ``text`` and the ``keys`` that tell texts apart; a partitioning by some
    of the keys is kept, so nothing is shuffled then.
    """
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0))
    terms = texts.select(*keys, word.alias("word")).select(*keys, F.xxhash64("word").alias("term"))
    weighted = terms.groupBy(*keys, "term").agg(F.log(F.count(F.lit(1))).alias("log_weight"))
    least = [F.min(_sample(F.col("term"), F.col("log_weight"), k)) for k in range(samples)]
    found = weighted.groupBy(*keys).agg(*[c.alias(f"least_{k}") for k, c in enumerate(least)])
    return found.select(*keys, F.array(*[F.hash(f"least_{k}") for k in range(samples)]).alias("signature"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples; texts without words are alike."""
    same = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x)
    return F.when(a.isNull() & b.isNull(), 1.0).otherwise(F.coalesce(same / F.size(a), F.lit(0.0)))


def as_text(signature: Column) -> Column:
    """Eight hexadecimal digits for each sample; empty for a text without words."""
    digits = F.transform(signature, lambda x: F.lower(F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")))
    return F.coalesce(F.array_join(digits, ""), F.lit(""))


def with_next(docs: DataFrame, ranges: int) -> DataFrame:
    """Every document with its successor's text, by ascending ``doc_id``; after the last, the first.

    Documents are dealt to ``ranges`` of ids of about equal size.  A range also gets the first
    document of the next one, marked ``guest``, so each range finds all successors by itself.
    Returns ``part, guest, doc_id, text, next_text``.
    """
    steps = [k / ranges for k in range(ranges)]
    bounds = docs.agg(F.percentile_approx("doc_id", steps, 10 * ranges), F.min("doc_id")).first()
    firsts = sorted({*(bounds[0] or [0]), 0 if bounds[1] is None else bounds[1]})
    known = F.array(*[F.lit(x).cast("long") for x in firsts])
    part = F.size(F.filter(known, lambda x: x <= F.col("doc_id"))) - 1
    before = F.when(part == 0, len(firsts) - 1).otherwise(part - 1)
    place = lambda p, guest: F.struct(p.cast("int").alias("part"), F.lit(guest).alias("guest"))
    places = F.when(F.array_contains(known, F.col("doc_id")), F.array(place(part, 0), place(before, 1)))
    dealt = docs.select(F.explode(F.coalesce(places, F.array(place(part, 0)))).alias("at"), "doc_id", "text")
    order = Window.partitionBy("part").orderBy("guest", "doc_id", "text")
    rows = dealt.select("at.part", "at.guest", "doc_id", "text")
    return rows.withColumn("next_text", F.lead("text").over(order))


def edited_likeness(docs: DataFrame, *, samples: int = SAMPLES, ranges: int = 64) -> DataFrame:
    """Fingerprints of all documents ``(doc_id, text)``, of an edited copy, and their likeness.

    The edited copy swaps a text's last half for the start of the next document's, so it
    shows how fingerprints follow a known change.  Returns ``doc_id, n_chars,
    edited_sha256, signature, edited_signature, near_edited, near_next``.  A null text
    counts as empty; texts without words have no signature and are like each other only.
    ``doc_id`` must be unique and not null; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - half)"), F.expr("left(next_text, half)"))
    keys = ["part", "guest", "doc_id"]
    pairs = with_next(rows, ranges).withColumn("half", half).withColumn("edited", edited)
    sides = F.array(F.struct(F.lit(0).alias("side"), "text"), F.struct(F.lit(1).alias("side"), F.col("edited").alias("text")))
    texts = pairs.select(*keys, F.explode(sides).alias("x")).select(*keys, "x.side", "x.text").where("guest = 0 or side = 0")
    side = lambda k: F.max(F.when(F.col("side") == k, F.col("signature")))
    found = signatures(texts, [*keys, "side"], samples)
    found = found.groupBy(*keys).agg(side(0).alias("signature"), side(1).alias("edited_signature"))
    facts = pairs.select(*keys, F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    order = Window.partitionBy("part").orderBy("guest", "doc_id")
    whole = facts.join(found, keys, "left").withColumn("next_signature", F.lead("signature").over(order))
    return whole.where("guest = 0").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "signature",
        "edited_signature",
        likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        likeness(F.col("signature"), F.col("next_signature")).alias("near_next"),
    )
