"""From raw documents to packed training sequences.

Each stage takes (spark, docs, base): the documents that the stage before it
kept, and the folder with the tables that models learn from. All but the last
return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcube.llm import jobs, language, near_duplicates, packing, repeated_lines, toxicity
from gridcube.llm.graph import save


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without a toxic sentence."""
    return toxicity.remove_toxic(docs, jobs.fit_toxicity(spark, base))


def drop_unidentified(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents whose language can be told."""
    return language.remove_unidentified(docs, jobs.languages_learned(spark, base))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the lines that another one has already."""
    return repeated_lines.remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group that shares four fifths of its word sequences."""
    return near_duplicates.remove_near_duplicates(docs, percent=80)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """A place in a training sequence for every piece of every document."""
    return packing.pack(docs, jobs.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the table documents; each reads what the one before it wrote."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
