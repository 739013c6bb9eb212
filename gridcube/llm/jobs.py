"""Ready-to-run jobs over a folder that holds the text tables: fn(spark, base) -> DataFrame.

The tokenizer folder is read from the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.llm import alignment, byte_pairs, language, licenses, near_duplicates, near_vectors, packing, quality, repeated_lines, toxicity, url_filter
from gridcube.llm.samples import held_out
from gridcube.sources.tables import table


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document, and which one of each group to keep."""
    return near_duplicates.near_duplicates(table(spark, base, "documents"), percent=85)


def group_near_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every embedding, and which one of each group to keep."""
    return near_vectors.near_vectors(table(spark, base, "embeddings"))


def languages_learned(spark: SparkSession, base: str) -> DataFrame:
    """Text and language of the documents that language models may learn from."""
    return table(spark, base, "documents").where(~held_out("doc_id")).select(F.col("doc_id").alias("id"), "text", "lang")


def identify_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document; a fifth of them is held out to measure the model."""
    found = language.identify_languages(table(spark, base, "documents"), languages_learned(spark, base))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "accepted")


def judge_urls(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block the url of every page."""
    return url_filter.judge_urls(table(spark, base, "pages"))


def judge_quality(spark: SparkSession, base: str) -> DataFrame:
    """Statistics of every document, and whether its quality is good enough to keep it."""
    labels = table(spark, base, "labels").select(F.col("doc_id").alias("id"), "quality")
    return quality.judge_quality(table(spark, base, "documents"), labels)


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """A place in a training sequence for every piece of every document."""
    return packing.pack(table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"))


def scan_licenses(spark: SparkSession, base: str) -> DataFrame:
    """The licence statements of every document."""
    return licenses.scan_licenses(table(spark, base, "documents"))


def remove_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that another one has already."""
    return repeated_lines.remove_repeated_lines(table(spark, base, "documents"))


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return byte_pairs.token_digests(table(spark, base, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def fit_toxicity(spark: SparkSession, base: str) -> np.ndarray:
    """The toxicity model, learned from the labels of documents that aren't held out."""
    labels = table(spark, base, "labels").where(~held_out("doc_id")).select(F.col("doc_id").alias("id"), "toxic")
    return toxicity.fit(table(spark, base, "documents").select(F.col("doc_id").alias("id"), "text"), labels)


def score_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document; a fifth of them is held out to measure the model."""
    found = toxicity.score_toxicity(table(spark, base, "documents"), fit_toxicity(spark, base))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted", "sentence", "sentence_score")


def align_tokenizers(spark: SparkSession, base: str) -> DataFrame:
    """How well the tokens of two vocabularies fit together in every document."""
    return alignment.summarize_alignment(table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
