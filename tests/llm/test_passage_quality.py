from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from churnkit.llm.passage_quality import AttentionModel, learn_quality, quality
from churnkit.llm.queries import document_quality
from tests.conftest import data
from tests.llm.rows import no_documents, odd_documents


def test_held_out_labels_are_predicted(spark):
    folder = data("sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_quality(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.9


def test_gradients_equal_small_differences():
    random = np.random.default_rng(1)
    x, counts, labels = random.standard_normal((9, 5)), np.array([2, 3, 4]), np.array([1.0, 0.0, 1.0])
    model = AttentionModel(np.zeros(5), np.ones(5))
    model.fit(x, counts, labels)

    def loss() -> float:
        score = model._forward(x, counts)["score"]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    model.weights = {k: 0.3 * random.standard_normal(v.shape) for k, v in model.weights.items()}
    slopes = model._gradients(model._forward(x, counts), labels)
    for name, weights in model.weights.items():
        at = tuple(0 for _ in weights.shape)
        weights[at] += 1e-5
        above = loss()
        weights[at] -= 2e-5
        assert abs((above - loss()) / 2e-5 - slopes[name][at]) < 1e-6
        weights[at] += 1e-5


def test_scores_equal_a_forward_pass_written_out_passage_by_passage():
    random = np.random.default_rng(3)
    x, counts = random.standard_normal((9, 5)), np.array([1, 6, 2])
    model = AttentionModel(np.zeros(5), np.ones(5))
    model.fit(x, counts, np.array([1.0, 0.0, 1.0]))
    model.weights = w = {k: random.standard_normal(v.shape) for k, v in model.weights.items()}

    def layer(values, matrix, bias=None):
        return [sum(v * matrix[i][j] for i, v in enumerate(values)) + (0 if bias is None else bias[j]) for j in range(matrix.shape[1])]

    def logistic(v: float) -> float:
        return 1 / (1 + math.exp(-v))

    wanted, at = [], 0
    for count in counts:
        hidden = [[math.tanh(v) for v in layer(row, w["encode"], w["encode_bias"])] for row in x[at:at + count]]
        energy = [math.exp(sum(a * math.tanh(c) * logistic(g) for a, c, g in zip(w["attend"], layer(h, w["content"]), layer(h, w["gate"]))))
                  for h in hidden]
        document = [sum(e * h[j] for e, h in zip(energy, hidden)) / sum(energy) for j in range(len(hidden[0]))]
        wanted.append(logistic(sum(d * s for d, s in zip(document, w["score"])) + w["score_bias"][0]))
        at += count
    assert np.allclose(model._forward(x, counts)["score"], wanted)


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark).withColumn("label", F.when(F.col("doc_id") % 3 < 2, F.col("doc_id") % 2))
    for model in (learn_quality(docs), learn_quality(docs.limit(0))):
        scores = [r[0] for r in docs.select(quality(docs.text, model, spark)).collect()]
        assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    empty = no_documents(spark)
    assert empty.select(quality(empty.text, model, spark)).count() == 0
