from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data
from tests.llm.rows import no_documents, odd_documents


def test_all_stages_keep_clean_documents(spark):
    docs = spark.read.parquet(f"{data('sf0.01')}/documents.parquet")
    sharded = corpus_pipeline.run(spark, data("sf0.01"))
    assert sharded.columns == [*docs.columns, "shard"]
    assert sharded.select("doc_id").distinct().count() > 0.6 * docs.count()


def test_every_stage_takes_odd_and_empty_tables(spark):
    for docs in (odd_documents(spark), no_documents(spark)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, data("sf0.001"))
            assert set(docs.columns) <= set(out.columns) and out.count() <= 3 * docs.count(), name


def test_only_text_in_a_language_never_learned_goes(spark):
    docs = spark.read.parquet(f"{data('sf0.01')}/documents.parquet").where(F.regexp_like("text", F.lit(r"\pL")))
    foreign = ["Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i "
               "sumieniem i powinni postępować wobec innych w duchu braterstwa.",
               "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα."]
    made = spark.createDataFrame([(-1 - i, text) for i, text in enumerate(foreign)], "doc_id long, text string")
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(made, allowMissingColumns=True), data("sf0.01"))
    ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert not ids & {-1, -2} and len(ids) >= 0.999 * docs.count()


def test_documents_stay_where_no_language_was_ever_labelled(spark):
    docs = odd_documents(spark).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, data("sf0.001"))
    assert kept.count() == docs.where(F.regexp_like("text", F.lit(r"\pL"))).count() > 0
