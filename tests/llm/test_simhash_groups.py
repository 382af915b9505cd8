from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
import xxhash

from churnkit.llm.components import connected_components
from churnkit.llm.simhash_groups import _links, fingerprints, keep_one_per_group, simhash_groups
from tests.conftest import data
from tests.llm.rows import no_documents, odd_documents, odd_texts, sentence


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, links) -> dict:
    lead = {n: n for n in nodes}

    def find(n):
        while lead[n] != n:
            n = lead[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        lead[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprints_equal_the_definition():
    texts = odd_texts() + ["ÀB c D", "x" * 5000, " lead and trail "]
    assert [int(f) for f in fingerprints(pa.array(texts, pa.string()))] == [plain_fingerprint(t) for t in texts]


def test_links_are_exactly_those_within_three_bits(spark):
    pick = random.Random(3)
    codes = {pick.getrandbits(64) for _ in range(60)} | {0}
    for base in list(codes):
        for bits in (1, 2, 3, 4, 5):
            codes.add(base ^ sum(1 << b for b in pick.sample(range(64), bits)))
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    found = _links(spark.createDataFrame([(c,) for c in signed], "code long")).collect()
    wanted = {frozenset((a, b)) for a in signed for b in signed if a != b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3}
    assert {frozenset(r) for r in found} == wanted


def test_components_of_chains_stars_and_loops(spark):
    pick = random.Random(5)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 199), (199, 200)]
    links += [(pick.randint(300, 400), pick.randint(300, 400)) for _ in range(60)]
    pick.shuffle(links)
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    wanted = plain_components({n for a, b in links if a != b for n in (a, b)}, links)
    assert got == wanted


@pytest.mark.parametrize("table", ["given", "odd"])
def test_groups_equal_a_comparison_of_all_pairs(spark, table):
    docs = odd_documents(spark) if table == "odd" else spark.read.parquet(f"{data('sf0.001')}/documents.parquet")
    rows = docs.select("doc_id", "text").collect()
    codes = {plain_fingerprint(r["text"]) for r in rows}
    component = plain_components(codes, [(a, b) for a in codes for b in codes if 0 < (a ^ b).bit_count() <= 3])
    ids: dict[int, list[int]] = {}
    for r in rows:
        if r["doc_id"] is not None:
            ids.setdefault(component[plain_fingerprint(r["text"])], []).append(r["doc_id"])
    wanted = [(r["doc_id"], plain_fingerprint(r["text"]), min(ids[component[plain_fingerprint(r["text"])]])) for r in rows]
    got = [(r[0], r[1] & (2 ** 64 - 1), r[2]) for r in simhash_groups(docs).collect()]
    assert sorted(got, key=str) == sorted(wanted, key=str)


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    groups = simhash_groups(docs)
    ids = [r[0] for r in kept.select("doc_id").collect()]
    assert sorted(ids) == sorted(r[0] for r in groups.select("component_id").distinct().collect())


def test_different_texts_under_one_id_or_none_are_judged_separately(spark):
    texts = [sentence(i, 50) for i in range(4)]
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[1]), (1, texts[0]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (3, texts[3])]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, texts[0]), (1, texts[1]), (None, texts[2]), (3, texts[3])], key=str)


def test_an_empty_table_has_no_groups(spark):
    assert simhash_groups(no_documents(spark)).count() == 0
    assert keep_one_per_group(no_documents(spark)).count() == 0
