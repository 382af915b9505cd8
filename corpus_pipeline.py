"""From raw documents to the shards of a training corpus, in five stages.

Each stage takes (spark, docs, sf_dir) and works on all that the one before it
kept; ``run`` writes every stage's result to the shared folder and reads it again.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import benchmark_leaks, language_mixture, shard_slots, simhash_groups, source_mix
from churnkit.session import fresh_dir, reliable_checkpoint
from churnkit.sources.tables import read_table

SHARDS = 8


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out null texts, texts without letters and texts that fit none of the languages labelled in ``docs``."""
    model = language_mixture.learn_languages(docs)
    found = language_mixture.languages(F.col("text"), model, spark)
    rows = docs.select(F.struct("*").alias("row"), "text").select("row", found.alias("found"))
    fits = F.coalesce(F.col("found.fit") >= language_mixture.MIN_FIT, ~F.col("found.lang").eqNullSafe(language_mixture.UNKNOWN))
    return rows.where(fits).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash_groups.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out documents that contain a benchmark item."""
    return benchmark_leaks.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin documents so that the sources come to their target weights."""
    return source_mix.mix_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of every document; shards have near-equal bytes."""
    return shard_slots.shard_documents(docs, SHARDS, fresh_dir(spark, "slot-map"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = reliable_checkpoint(stage(spark, docs, sf_dir), name)
    return docs
