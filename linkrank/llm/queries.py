"""Jobs over the stored text tables, one function ``(spark, folder)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import (
    centroids,
    decontamination,
    languages,
    licenses,
    line_dedup,
    packing,
    simhash,
    suffix_dedup,
    token_counts,
    token_files,
    toxicity,
    weighted_sampling,
)
from linkrank.session import new_run_dir, read_table

TOKENIZER_DIR = "TOKENIZER_DIR"


def _tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ[TOKENIZER_DIR], name)


def pack_into_windows(docs: DataFrame) -> DataFrame:
    """Training windows of 2048 ids over ``docs``, one row per piece with its checksum."""
    pieces = packing.pack_documents(docs, _tokenizer("byte_bpe_50k.json"), end_id=1)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training windows."""
    return pack_into_windows(read_table(spark, folder, "documents"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token files, read them back and list every document."""
    path = new_run_dir(spark, "token-ids")
    token_files.write_token_files(
        read_table(spark, folder, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=2
    )
    found = token_files.read_token_files(spark, path)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.simhash_groups(read_table(spark, folder, "documents"), words=3, radius=3)
    digits = F.lower(F.lpad(F.hex("code"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document, to plan training budgets."""
    return token_counts.token_counts(
        read_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model")
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names, and where the naming phrases stand."""
    found = licenses.scan_licenses(read_table(spark, folder, "documents"))
    places = F.col("phrase_places")
    return found.select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.get(places, F.lit(0)).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def weighted_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted-sampling fingerprints of every document and of a copy with its last half replaced."""
    found = weighted_sampling.edited_likeness(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        weighted_sampling.as_text(F.col("signature")).alias("fingerprint"),
        weighted_sampling.as_text(F.col("edited_signature")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it repeats."""
    return decontamination.find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many lines it has and which of them repeat earlier lines."""
    docs = read_table(spark, folder, "documents")
    sizes = docs.select("doc_id", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long").alias("n_lines"))
    gone = F.coalesce("lines", F.array().cast("array<int>"))
    return sizes.join(line_dedup.repeated_lines(docs), "doc_id", "left").select(
        "doc_id", "n_lines", F.size(gone).cast("long").alias("n_removed"), gone.alias("removed_lines")
    )


#: English insults.  A toxic text that has one also counts as insulting, with three as abusive.
INSULTS = "clown disgusting idiot loser moron pathetic scum stupid trash worthless".split()
TOXICITY_CATEGORIES = ["insult", "abuse", "toxic"]


def fit_document_toxicity(spark: SparkSession, folder: str) -> list[toxicity.Link]:
    """A chain from the stored labels, which only say toxic or not, and narrower ones by word list."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxicity.MOST_EXAMPLES)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    words = F.split(F.lower("text"), "[^a-z]+")
    insults = F.size(F.array_intersect(words, F.array(*map(F.lit, INSULTS))))
    examples = docs.join(F.broadcast(chosen), "doc_id").withColumns(
        {"insult": F.col("toxic") * (insults >= 1).cast("int"), "abuse": F.col("toxic") * (insults >= 3).cast("int")}
    )
    return toxicity.fit_toxicity(examples, TOXICITY_CATEGORIES)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each toxicity category for every document, and the verdict."""
    chain = fit_document_toxicity(spark, folder)
    scored = toxicity.score_toxicity(read_table(spark, folder, "documents"), chain)
    named = [F.col("scores")[k].alias(name) for k, name in enumerate(TOXICITY_CATEGORIES)]
    return scored.select("doc_id", *named, (F.col("scores")[2] >= 0.5).alias("is_toxic"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when passages of 50 bytes that earlier ones have are removed."""
    found = suffix_dedup.remove_repeated_passages(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding after five rounds around 40 centroids, with the clusters' spread."""
    found, places = centroids.cluster_vectors(read_table(spark, folder, "embeddings"), seed=2)
    digests = [(k, ",".join(map(str, place))) for k, place in enumerate(places.tolist())]
    named = spark.createDataFrame(digests, "cluster int, components string")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = found.agg(F.sum("distance").alias("inertia"))
    # One row for each centroid, of which there are 40 at most.
    each = F.broadcast(sums.join(named, "cluster").crossJoin(total))
    return found.join(each, "cluster").select(
        F.col("id").alias("vec_id"),
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        F.sha2("components", 256).alias("centroid_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; the others test the model."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = languages.fit_languages(docs.where(~held_out))
    found = languages.label_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "spans")
