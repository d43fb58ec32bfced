"""Ready jobs: each reads ``<folder>/<table>.parquet`` and applies one operator with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm import (
    language_centroids, ngram_join, robust_rules, shard_tree, source_mixing, string_tiling, substring_dedup,
    subword_quality, token_alignment, token_transducer, warc, weak_toxicity,
)

SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int, part: int) -> Column:
    """Whether a document belongs to the fold that is held out from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def _scored(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of them is held out from learning."""
    held_out = _fold(5, 0)
    labels = _table(spark, folder, "labels").where(~held_out)
    return _scored(subword_quality.score_quality(_table(spark, folder, "documents"), labels), held_out)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 35 words that stand elsewhere too are cut."""
    cut = substring_dedup.remove_repeated_passages(_table(spark, folder, "documents"), window=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents give away."""
    return string_tiling.find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of them is held out from learning."""
    held_out = _fold(4, 2)
    labels = _table(spark, folder, "labels").where(~held_out)
    return _scored(weak_toxicity.score_toxicity(_table(spark, folder, "documents"), labels), held_out)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all pages, after writing them to WARC archives and reading these."""
    return warc.rewrite_and_read(_table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of them is held out from learning."""
    held_out = _fold(3, 1)
    docs = _table(spark, folder, "documents")
    found = language_centroids.identify_language(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether rules and outlier test keep it."""
    return robust_rules.judge_quality(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and the place in it of every document, and its shard if there were one more."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = shard_tree.shard_of(docs, "doc_id", shard_tree.even_tree(SHARDS))
    placed = shard_tree.shard_of(placed, "doc_id", shard_tree.even_tree(SHARDS + 1), "grown_shard")
    numbered = shard_tree.number_in_shards(placed, "shard", ["doc_id", "text_crc32", "size"])
    return numbered.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word shingles, directly or through others."""
    groups = ngram_join.ngram_groups(_table(spark, folder, "documents"), n=3, percent=90)
    return groups.select(F.col("id").alias("doc_id"), F.col("n_grams").alias("n_shingles"), F.col("group").alias("component_id"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    return source_mixing.mix_sources(_table(spark, folder, "documents"))


def token_links(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, and how common their linked tokens are.

    ``tokenizers`` is the folder of their files, by default the one that TOKENIZER_DIR names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(_table(spark, folder, "documents"), f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model")


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The number of tokens of every document, and whether it passes a context of 4,096; ``tokenizers`` as for ``token_links``."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_transducer.count_tokens(_table(spark, folder, "documents"), f"{tokenizers}/piece_bpe_32k.model")
