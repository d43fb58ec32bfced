"""From raw documents to training shards, in five stages.

Each stage is a function of (spark, docs, folder) that works on all rows its
predecessor kept. Stages return the columns of ``documents``, the last one the
shard too. ``run`` writes every stage as Parquet to the session's shared
storage before the next one starts, so a lost executor never sets the pipeline
back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innkeep.llm.ngram_join import keep_one_per_group
from innkeep.llm.robust_rules import keep_good
from innkeep.llm.shard_tree import even_tree, shard_of
from innkeep.llm.source_mixing import take_mix
from innkeep.llm.string_tiling import drop_contaminated
from innkeep.plans.storage import new_output_dir, write_and_read

SHARDS = 24


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that break no rule and are no outliers in their language and source."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group that shares four fifths of its 5-word shingles."""
    return keep_one_per_group(docs, n=5, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that give no item of ``<folder>/benchmark.parquet`` away."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their sources take them."""
    return take_mix(docs)


def sharding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with the number of their shard."""
    return shard_of(docs, "doc_id", even_tree(SHARDS))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, folder), new_output_dir(spark, f"corpus-{name}"))
    return docs
