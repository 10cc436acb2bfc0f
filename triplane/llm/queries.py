"""The corpus operators applied to a folder of tables.

Every function takes ``(spark, folder)`` and reads ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplane.llm import (
    decontamination,
    divergence,
    language,
    license_scan,
    lines,
    packing,
    personal_data,
    secret_scan,
    sharding,
    simhash,
    token_alignment,
    toxicity,
    vector_search,
)
from triplane.llm.common import held_out
from triplane.sources.tables import read_input

SHARDS = [f"shard-{k:03d}" for k in range(256)]


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, out of 256."""
    return sharding.place_on_shards(read_input(spark, folder, "documents"), ["doc_id"], SHARDS)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_input(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return decontamination.find_test_items(read_input(spark, folder, "documents"),
                                           read_input(spark, folder, "benchmark"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and offset of every piece of every document."""
    return packing.pack(read_input(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    documents = read_input(spark, folder, "documents")
    apart = held_out(F.col("doc_id"))
    trees = language.train(documents.filter(~apart))
    return language.identify(documents, trees).select("doc_id", apart.alias("held_out"), "lang_pred", "score",
                                                      "bits_per_byte")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with every repeated or nearly repeated line removed."""
    return lines.drop_repeated_lines(read_input(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in every document."""
    return license_scan.scan_licences(read_input(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    documents = read_input(spark, folder, "documents")
    return personal_data.find_personal_data(documents, personal_data.train(documents))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return vector_search.top_k(read_input(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    documents = read_input(spark, folder, "documents")
    apart = held_out(F.col("doc_id"))
    network = toxicity.train(documents, read_input(spark, folder, "labels"), ~apart)
    return toxicity.score_documents(documents, network).select("doc_id", apart.alias("held_out"), "score", "predicted")


def divergence_of_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms they overuse."""
    return divergence.source_divergence(read_input(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document."""
    return secret_scan.find_secrets(read_input(spark, folder, "documents"))


def document_token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies match in every document.
    Their files are read from ``tokenizers``, by default ``$TOKENIZER_DIR``."""
    both = token_alignment.Tokenizers(tokenizers or os.environ["TOKENIZER_DIR"])
    return token_alignment.align_tokens(read_input(spark, folder, "documents"), both)
