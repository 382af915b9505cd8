from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from churnkit.llm.source_mix import document_sizes, mix_documents, mix_sizes, source_rates, word_count
from tests.conftest import data
from tests.llm.rows import no_documents, odd_documents, sentence


def plain_targets(sizes: dict) -> dict:
    """Share the total by weight again and again until no source is above three times its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    capped: set = set()
    total = sum(sizes.values())
    while True:
        free = total - sum(3 * sizes[s] for s in capped)
        shared = sum(weight[s] for s in order if s not in capped)
        above = {s for s in order if s not in capped and free * weight[s] / shared > 3 * sizes[s]}
        if not above:
            return {s: 3 * sizes[s] if s in capped else free * weight[s] / shared for s in order}
        capped |= above


@pytest.mark.parametrize("table", ["given", "odd"])
def test_targets_equal_repeated_sharing(spark, table):
    docs = odd_documents(spark) if table == "odd" else spark.read.parquet(f"{data('sf0.01')}/documents.parquet")
    sizes: dict = defaultdict(int)
    for r in docs.select("source", "text").collect():
        sizes[r["source"]] += len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
    got = {r["source"]: r for r in source_rates(docs.select("source", word_count(docs.text).alias("size"))).collect()}
    wanted = plain_targets(sizes)
    assert {s: r["source_size"] for s, r in got.items()} == sizes
    for source, target in wanted.items():
        assert got[source]["target"] == pytest.approx(target)


def test_documents_are_taken_by_rate_and_runs_agree(spark):
    docs = spark.read.parquet(f"{data('sf0.01')}/documents.parquet")
    rows = mix_sizes(document_sizes(docs)).collect()
    assert sorted(rows) == sorted(mix_sizes(document_sizes(docs.repartition(5))).collect())
    assert all(int(r["rate"]) <= r["copies"] <= min(int(r["rate"]) + 1, 3) and r["taken"] == r["copies"] * r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own) / 2 + 1
    copies = {r["doc_id"]: r["copies"] for r in rows if r["copies"]}
    mixed = {r["doc_id"]: r["count"] for r in mix_documents(docs).groupBy("doc_id").count().collect()}
    assert mixed == copies


@pytest.mark.parametrize("same_text", [False, True])
def test_sources_without_ids_come_to_their_targets(spark, same_text):
    rows = [(None if s == "b" else 1, sentence(0 if same_text else i, 20), s) for s in "abc" for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = mix_sizes(document_sizes(docs)).groupBy("source").sum("taken").collect()
    mixed = mix_documents(docs).groupBy("source").agg(F.sum(word_count(F.col("text")))).collect()
    assert sorted(map(tuple, sizes)) == sorted(map(tuple, mixed))
    for source, words in mixed:
        assert abs(words - {"a": 7500, "b": 3000, "c": 1500}[source]) <= 20


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mix_documents(no_documents(spark)).count() == 0
