from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from churnkit.llm import benchmark_leaks as leaks
from tests.conftest import data
from tests.llm.rows import no_documents, odd_documents, sentence


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def shingles(text: str | None, size: int) -> set[str]:
    own = words(text)
    return {" ".join(own[i:i + size]) for i in range(max(len(own) - size + 1, 1))} if own else set()


def contained(docs, items) -> list[tuple]:
    """Items of fewer than five words are compared by shingles of their own length."""
    sets = [(i["item_id"], min(len(words(i["text"])), 5)) for i in items]
    sets = [(i, size, shingles(item["text"], size)) for (i, size), item in zip(sets, items) if size]
    out = []
    for d in docs:
        own = {size: shingles(d["text"], size) for _, size, _ in sets}
        out += [(d["doc_id"], i, pytest.approx(len(s & own[size]) / len(s))) for i, size, s in sets if len(s & own[size]) >= 0.8 * len(s)]
    return out


def compare(docs, benchmark):
    got = [tuple(r) for r in leaks.benchmark_leaks(docs, benchmark).collect()]
    wanted = contained(docs.select("doc_id", "text").collect(), benchmark.collect())
    assert len(got) == len(wanted) and all(g in wanted for g in got)
    return got


def test_given_documents_equal_a_comparison_of_all_pairs(spark):
    folder = data("sf0.01")
    assert compare(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))


def test_items_of_all_sizes_inside_long_documents(spark, monkeypatch):
    pick = random.Random(1)
    items = [(i, sentence(1000 + i, n)) for i, n in enumerate([1, 2, 3, 4, 5, 6, 9, 12, 17, 33, 40, 65, 130, 400] * 4)]
    docs = []
    for i, text in items:
        words = sentence(5000 + i, 6000).split()
        at = pick.randint(0, 6000)
        docs.append((i, " ".join(words[:at] + text.upper().split() + words[at:])))
    docs.append((99, sentence(9, 3000)))
    items += [(90, None), (91, ""), (92, "only three words"), items[3]]
    documents, benchmark = (spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id int, text string"))
    found = compare(documents, benchmark)
    monkeypatch.setattr(leaks, "BLOCK_BYTES", 20_000)
    assert sorted(compare(documents, benchmark)) == sorted(found)


def test_no_short_item_inside_a_long_document_is_missed():
    items = [sentence(1000 + i, 5 + i % 4) for i in range(2000)]
    index = leaks.ItemIndex(list(range(2000)), pa.array(items))
    docs = [" ".join([sentence(1, 90), *items[i:i + 20], sentence(2, 90)]) for i in range(0, 2000, 20)]
    assert [sorted(f["item_id"] for f in found) for found in index.contained(pa.array(docs))] == [
        list(range(i, i + 20)) for i in range(0, 2000, 20)]


def test_rows_that_share_an_id_or_have_none_are_judged_by_their_text(spark):
    rows = [(i, sentence(seed, 80)) for i in (None, 7) for seed in (1, 2)]
    benchmark = spark.createDataFrame([(1, sentence(1, 80))], "item_id long, text string")
    clean = leaks.without_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert sorted(map(tuple, clean.collect()), key=str) == sorted([(None, sentence(2, 80)), (7, sentence(2, 80))], key=str)


def test_odd_rows_and_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, sentence(1, 60)), (2, "one two"), (3, None)], "item_id long, text string")
    docs = odd_documents(spark)
    compare(docs, benchmark)
    clean = leaks.without_leaks(docs, benchmark)
    assert set(clean.columns) == set(docs.columns)
    assert {r[0] for r in clean.select("doc_id").collect()} == {r["doc_id"] for r in docs.collect()} - {4, 5, 6, 7}
    assert leaks.benchmark_leaks(no_documents(spark), benchmark).count() == 0
    assert leaks.benchmark_leaks(docs, benchmark.limit(0)).count() == 0
