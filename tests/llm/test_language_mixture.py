from __future__ import annotations

from pyspark.sql import functions as F

from churnkit.llm.language_mixture import languages, learn_languages
from churnkit.llm.queries import document_languages
from tests.conftest import data
from tests.llm.rows import no_documents, odd_documents


def test_held_out_documents_are_recognised(spark):
    docs = spark.read.parquet(f"{data('sf0.01')}/documents.parquet")
    found = document_languages(spark, data("sf0.01")).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    share = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert share[1] > 100 and share[0] > 0.98


def test_a_text_in_two_languages_has_both(spark):
    docs = spark.read.parquet(f"{data('sf0.01')}/documents.parquet").where("length(text) BETWEEN 2000 AND 4000")
    model = learn_languages(docs)
    texts = {lang: docs.where(F.col("lang") == lang).first()["text"] for lang in ("en", "fr", "de")}
    made = spark.createDataFrame([(1, texts["en"] + "\n" + texts["fr"]), (2, texts["de"])], "doc_id int, text string")
    got = {r[0]: {x["lang"]: x["share"] for x in r[1]} for r in
           made.select("doc_id", languages(F.col("text"), model, spark)["languages"]).collect()}
    assert set(got[1]) == {"en", "fr"} and min(got[1].values()) > 0.25
    assert set(got[2]) == {"de"}


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    for model in (learn_languages(docs), learn_languages(no_documents(spark))):
        rows = docs.select("doc_id", languages(docs.text, model, spark).alias("r")).where("doc_id IS NOT NULL").select("doc_id", "r.*").collect()
        got = {r["doc_id"]: r for r in rows}
        assert len(rows) == docs.where("doc_id IS NOT NULL").count()
        assert all(got[i]["lang"] == "und" and got[i]["score"] == 0 for i in (0, 1, 2, 10, 11, 12))
        assert all(0 <= r["score"] <= 1 for r in rows)
        assert got[5]["lang"] == ("en" if model.languages else None)
