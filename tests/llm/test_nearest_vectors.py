from __future__ import annotations

import numpy as np
import pytest

from churnkit.llm import nearest_vectors as nearest
from churnkit.llm.queries import nearest_neighbours
from tests.conftest import data


def brute_force(rows: list[tuple], query_ids: list[int], k: int) -> dict[int, list[tuple[int, float]]]:
    good = {i: np.array(v, float) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    out = {}
    for q in query_ids:
        if q in good:
            a = good[q]
            scored = [(round(float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)), 12), i) for i, b in good.items() if i != q]
            out[q] = [(i, s) for s, i in sorted(scored, key=lambda x: (-x[0], x[1]))[:k]]
    return out


def test_recall_and_scores_on_given_vectors(spark):
    rows = [(r[0], r[1]) for r in spark.read.parquet(f"{data('sf0.1')}/embeddings.parquet").select("vec_id", "embedding").collect()]
    wanted = brute_force(rows, [i for i, _ in rows if i % 50 == 0], 5)
    got = {(r["query_id"], r["vec_id"]): r["score"] for r in nearest_neighbours(spark, data("sf0.1")).collect()}
    pairs = {(q, i): s for q, found in wanted.items() for i, s in found}
    assert len(got) == len(pairs)
    assert len(got.keys() & pairs.keys()) >= 0.98 * len(pairs)
    assert all(got[p] == pytest.approx(pairs[p]) for p in got.keys() & pairs.keys())


def test_ties_odd_vectors_and_several_query_blocks(spark, monkeypatch):
    random = np.random.default_rng(4)
    rows = [(i, random.standard_normal(6).tolist()) for i in range(40)]
    rows += [(i, rows[3][1]) for i in range(40, 80)]
    rows += [(80, None), (81, []), (82, [0.0] * 6), (83, [float("nan")] * 6), (84, [float("inf")] + [1.0] * 5), (85, [None] + [1.0] * 5), rows[7]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    rows = [(r[0], r[1]) for r in vectors.collect()]
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 30)
    found = nearest.nearest_vectors(vectors, vectors, k=5).collect()
    wanted = brute_force(rows, sorted({i for i, _ in rows}), 5)
    got: dict[int, list] = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert got == {q: [i for i, _ in near] for q, near in wanted.items()}


def test_few_and_no_candidates(spark):
    two = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest.nearest_vectors(two, two.where("vec_id = 1")).collect()] == [(1, 1, 2, 0.0)]
    assert nearest.nearest_vectors(two.limit(0), two).count() == 0
    assert nearest.nearest_vectors(two, two.limit(0)).count() == 0
