"""Turn a folder of raw documents into packed training windows.

Each stage gets the documents that the stage before it kept and returns those it keeps,
with the same columns; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.llm import queries
from linkrank.llm.decontamination import reject_leaks
from linkrank.llm.line_dedup import remove_repeated_lines
from linkrank.llm.simhash import keep_one_of_each_group
from linkrank.llm.toxicity import reject_toxic
from linkrank.session import new_run_dir, read_table


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity models, fitted on the folder's labels, don't reject."""
    return reject_toxic(docs, queries.fit_document_toxicity(spark, folder))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that repeat earlier ones."""
    return remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_of_each_group(docs, words=3, radius=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't repeat an item of the folder's benchmark."""
    return reject_leaks(docs, read_table(spark, folder, "benchmark"))


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training windows over all documents that are left."""
    return queries.pack_into_windows(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written and read again."""
    target, docs = new_run_dir(spark, "corpus"), read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(path := f"{target}/{number}")
        docs = spark.read.parquet(path)
    return docs
