"""The corpus operators with production settings, each over its whole table.

Every function takes (spark, folder), where ``folder`` holds the input tables as
``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import (benchmark_leaks, language_mixture, nearest_vectors, ngram_automaton, passage_quality,
                          repeated_lines, shard_slots, simhash_groups, source_mix, token_counts, token_files)
from churnkit.session import fresh_dir, reliable_checkpoint
from churnkit.sources.tables import read_table

SHARDS = 8
QUERY_EVERY = 50


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(doc_id: Column, folds: int) -> Column:
    """The part a document belongs to when some are held out from learning."""
    return F.crc32(doc_id.cast("string")) % folds


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors.nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0), k=5)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that stood earlier in the corpus."""
    return repeated_lines.without_repeated_lines(read_table(spark, folder, "documents"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of the item they hold."""
    return benchmark_leaks.benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place within the shard of every document, for shards of near-equal bytes."""
    docs = read_table(spark, folder, "documents")
    sized = reliable_checkpoint(docs.select(
        "doc_id", shard_slots.stored_bytes(F.col("text")).alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        shard_slots.slot_of(F.col("doc_id"), F.col("text")).alias("slot")), "sizes")
    maps = fresh_dir(spark, "slot-map")
    shard_slots.store_map(shard_slots.first_map(spark, shard_slots.slot_sizes(sized), SHARDS), maps)
    slot_map = shard_slots.load_map(spark, maps)
    numbered = shard_slots.number_rows(shard_slots.place(sized, slot_map), slot_map, ["doc_id", "text_crc32"])
    return numbered.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                           F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                           F.col("slot").alias("virtual_slot"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents and list from the files where each document's ids are."""
    path = fresh_dir(spark, "tokens")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, _tokenizer("word_bpe_49k.json"))
    return token_files.token_index(spark, path)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language and language mixture of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold(F.col("doc_id"), 4) == 2
    model = language_mixture.learn_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        language_mixture.languages(F.col("text"), model, spark).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.languages"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document under a unigram vocabulary with scores learned from all of them."""
    docs = read_table(spark, folder, "documents")
    scores = token_counts.learn_scores(docs, _tokenizer("piece_bpe_32k.model"))
    return docs.select("doc_id", token_counts.token_count(F.col("text"), scores, spark).alias("n_tokens"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold(F.col("doc_id"), 5) == 0
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = passage_quality.learn_quality(
        docs.where(~held_out).select("doc_id", "text").join(labels.where(~held_out), "doc_id"))
    return (docs.select("doc_id", held_out.alias("held_out"), passage_quality.quality(F.col("text"), model, spark).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_groups.simhash_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix of all sources takes of every document."""
    sizes = source_mix.document_sizes(read_table(spark, folder, "documents"))
    return source_mix.mix_sizes(sizes).select("doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a word-pair model learned from six sevenths of them."""
    held_out = _fold(F.col("doc_id"), 7) == 2
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("learn"))
    return ngram_automaton.score_texts(docs).withColumn("held_out", held_out)
