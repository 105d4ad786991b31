"""From raw documents to packed training sequences.

Five stages in order: drop documents whose language can't be told, keep one
document of each group of near duplicates, cut strings that repeat across
documents, drop documents that hold benchmark passages, and pack what is left.
Each stage reads what the one before it has written, so a lost executor or a
restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loam.llm.frames import documents, use_small_batches
from loam.llm.languages import keep_identified
from loam.llm.leaks import drop_leaks
from loam.llm.near_duplicates import drop_near_duplicates
from loam.llm.packing import pack_documents, read_definition
from loam.llm.repeats import remove_repeats
from loam.session import run_folder
from loam.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised."""
    use_small_batches(spark)
    return keep_identified(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long strings that they share with others."""
    use_small_batches(spark)
    return remove_repeats(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    use_small_batches(spark)
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the training sequences."""
    use_small_batches(spark)
    return pack_documents(docs, read_definition())


STAGES = [
    ("language", identify_languages),
    ("near duplicates", remove_near_duplicates),
    ("repeated strings", remove_repeated_strings),
    ("benchmark leaks", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed pieces."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
