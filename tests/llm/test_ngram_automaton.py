from __future__ import annotations

import re
from collections import Counter
from math import isclose, log10

import pytest
from pyspark.sql import functions as F

from churnkit.llm.ngram_automaton import score_texts
from churnkit.llm.queries import document_likelihoods
from tests.conftest import data
from tests.llm.rows import no_documents, odd_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(A_TO_Z)) + ["<end>"]


def brute_force(rows, prior: float) -> list[tuple]:
    """Every text scored with plain dictionaries of counts."""
    words, pairs, texts = Counter(), Counter(), 0
    for _, text, learn in rows:
        if learn:
            words.update(tokens(text))
            pairs.update(zip(["<start>", *tokens(text)], tokens(text)))
            texts += 1
    total, types = sum(words.values()), len(words)
    root = lambda w: (words[w] + 1) / (total + types + 1)
    behind = lambda v: texts if v == "<start>" else words[v]
    step = lambda v, w: (pairs[v, w] + prior * root(w)) / (behind(v) + prior)
    return [(i, len(tokens(t)), sum(words[w] > 0 for w in tokens(t)), total, sum(log10(root(w)) for w in tokens(t)),
             sum(log10(step(v, w)) for v, w in zip(["<start>", *tokens(t)], tokens(t)))) for i, t, _ in rows]


@pytest.mark.parametrize("parts", [1, 5])
def test_scores_equal_plain_counting(spark, parts):
    docs = odd_documents(spark).withColumn("learn", F.expr("CASE WHEN doc_id % 3 > 0 THEN true WHEN doc_id % 2 = 0 THEN false END"))
    columns = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    got = [tuple(r) for r in score_texts(docs.repartition(parts), 4.0).select(columns).collect()]
    want = brute_force([tuple(r) for r in docs.select("doc_id", "text", "learn").collect()], 4.0)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert len(got) == len(want)
    for a, b in zip(sorted(got, key=key), sorted(want, key=key)):
        assert a[:4] == b[:4] and all(isclose(x, y, rel_tol=1e-9) for x, y in zip(a[4:], b[4:]))


def test_nothing_to_learn_from_and_nothing_to_score(spark):
    unlearned = score_texts(odd_documents(spark).withColumn("learn", F.lit(False)))
    assert unlearned.where("n_known = 0 AND train_tokens = 0 AND base_score = 0").count() == odd_documents(spark).count()
    assert score_texts(no_documents(spark).withColumn("learn", F.lit(True))).count() == 0


def test_held_out_documents_are_likelier_than_by_single_words(spark):
    scored = document_likelihoods(spark, data("sf0.01")).where("held_out")
    share, gain = scored.agg(F.avg((F.col("score") > F.col("base_score")).cast("int")), F.sum(F.col("score") - F.col("base_score"))).first()
    assert share > 0.8 and gain > 0
