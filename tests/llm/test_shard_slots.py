from __future__ import annotations

import os
import zlib

from pyspark.sql import functions as F

from churnkit.llm import shard_slots
from churnkit.llm.queries import sharded_documents
from tests.conftest import data
from tests.llm.rows import no_documents, odd_documents


def sized_documents(docs):
    return docs.select("doc_id", shard_slots.slot_of(F.col("doc_id"), F.col("text")).alias("slot"),
                       shard_slots.stored_bytes(F.col("text")).alias("size"))


def test_shards_hold_near_equal_bytes_and_rows_are_numbered(spark):
    sized = sized_documents(spark.read.parquet(f"{data('sf0.01')}/documents.parquet"))
    slot_map = shard_slots.first_map(spark, shard_slots.slot_sizes(sized), 8)
    rows = shard_slots.number_rows(shard_slots.place(sized, slot_map), slot_map, ["doc_id"]).collect()
    loads = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(8)]
    assert max(loads) - min(loads) < 0.02 * sum(loads) / 8
    for s in range(8):
        assert sorted(r["position"] for r in rows if r["shard"] == s) == list(range(sum(r["shard"] == s for r in rows)))


def test_a_new_shard_only_takes_slots_and_versions_stay(spark, scratch):
    sized = sized_documents(spark.read.parquet(f"{data('sf0.01')}/documents.parquet"))
    sizes, folder = shard_slots.slot_sizes(sized), os.path.join(scratch, "map")
    shard_slots.store_map(shard_slots.first_map(spark, sizes, 8), folder)
    shard_slots.store_map(shard_slots.rebalanced_map(shard_slots.load_map(spark, folder), sizes, 9), folder)
    old = {r["slot"]: r["shard"] for r in shard_slots.load_map(spark, folder, 1).collect()}
    new = {r["slot"]: r["shard"] for r in shard_slots.load_map(spark, folder).collect()}
    moved = [s for s in old if old[s] != new[s]]
    assert old.keys() == new.keys() and moved and all(new[s] == 8 for s in moved)
    size = {slot: b for slot, b, _ in sizes}
    loads = [sum(size[s] for s in new if new[s] == shard) for shard in range(9)]
    assert max(loads) < 1.05 * sum(loads) / 9
    fewer = shard_slots.rebalanced_map(shard_slots.load_map(spark, folder), sizes, 5).collect()
    assert {r["shard"] for r in fewer} == set(range(5)) and {r["version"] for r in fewer} == {3}


def test_query_columns_equal_values_computed_row_by_row(spark):
    folder = data("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs}
    rows = sharded_documents(spark, folder).collect()
    assert len(rows) == len(texts) == len({r["doc_id"] for r in rows})
    for r in rows:
        text = texts[r["doc_id"]]
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(text) + 1, zlib.crc32(text), "bytes", None)
    for shard in range(8):
        own = sorted((r["slot"], r["size"]) for r in rows if r["shard"] == shard)
        assert [slot for slot, _ in own] == list(range(len(own)))
        assert abs(sum(size for _, size in own) / sum(r["size"] for r in rows) - 1 / 8) < 0.01 / 8


def test_odd_rows_and_empty_tables(spark, scratch):
    docs = odd_documents(spark)
    out = shard_slots.shard_documents(docs, 3, os.path.join(scratch, "odd"))
    assert out.columns == [*docs.columns, "shard"] and out.count() == docs.count()
    clash = shard_slots.shard_documents(docs.withColumn("shard", F.lit("x")), 3, os.path.join(scratch, "clash"))
    assert dict(clash.dtypes)["shard"] == "int" and clash.count() == docs.count()
    assert shard_slots.shard_documents(no_documents(spark), 3, os.path.join(scratch, "none")).count() == 0
