"""The corpus operators applied to the tables of a data folder, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagwise.llm import (
    byte_bpe,
    exact_dedup,
    html_text,
    impact_search,
    language_id,
    license_scan,
    mixing,
    near_dedup,
    quality,
    sharding,
    url_filter,
    whitening,
    word_bpe,
)
from flagwise.sources.tables import read_table

SHARDS = 40


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text, and which of them stays."""
    return exact_dedup.text_groups(read_table(spark, data_dir, "documents")).drop("row")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a mixture of sources, languages and topics draws."""
    return mixing.draw_documents(read_table(spark, data_dir, "documents")).drop("text_key")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices that each document holds."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules of documents and hosts."""
    return quality.judge_documents(read_table(spark, data_dir, "documents")).drop("text_key")


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents dealt over shards of near equal bytes."""
    placed = sharding.shard_by_bytes(read_table(spark, data_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and which of them stays."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents")).drop("text_key")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model fitted on three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    apart = language_id.held_out()
    model = language_id.fit(docs.where(~apart))
    found = language_id.predict_languages(docs, model)
    return found.select("doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score")


def token_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document, by default with the multilingual vocabulary in ``TOKENIZER_DIR``."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_documents(read_table(spark, data_dir, "documents"), vocabulary, with_ids=False)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_pages(read_table(spark, data_dir, "pages"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the url of every web page is allowed."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"))


def word_token_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Word-level token counts and digests of every document, by default with the vocabulary in ``TOKENIZER_DIR``."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return word_bpe.encode_documents(read_table(spark, data_dir, "documents"), vocabulary, with_ids=False)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that resemble each benchmark item most."""
    return impact_search.top_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the 32 main axes of all; ``deviation`` is null where a long can't hold it."""
    whitened = whitening.whiten(read_table(spark, data_dir, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
