from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnkit.llm.periodic_runs import periodic_runs, text_runs
from tests.llm.rows import no_documents, odd_documents, odd_texts


def brute_force(words: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch at every distance; of the same stretch the smallest period counts."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        at = 0
        while at < n - period:
            end = at
            while end < n - period and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(6, 4 * period):
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_words(seed: int) -> list[int]:
    """Random words with periodic passages, some with periodic periods."""
    pick = random.Random(seed)
    letters = pick.choice([1, 2, 3, 20])
    words: list[int] = []
    while len(words) < pick.choice([5, 40, 300, 900]):
        root = [pick.randrange(letters) for _ in range(pick.randint(1, pick.choice([3, 9, 40])))]
        if pick.random() < 0.3:
            root = root[:2] * pick.randint(1, 9) + root
        times = pick.choice([1, 1, 3, 4, 5, 9])
        words += (root * times)[:len(root) * times - pick.randrange(len(root))]
    return words


@pytest.mark.parametrize("group", range(20))
def test_runs_equal_brute_force(group):
    texts = [made_words(1000 * group + i) for i in range(15)] + [[], [7]]
    starts = np.append(0, np.cumsum([len(t) for t in texts]))
    runs = text_runs(np.array(sum(texts, []), np.int64), starts)
    for i, words in enumerate(texts):
        assert [tuple(r[1:]) for r in runs.tolist() if r[0] == i] == brute_force(words), (group, i)


def test_texts_collapse_to_one_period(spark):
    made = [(1, "so  it goes " * 5 + "on"), (2, "no no no no no no"), (3, "no no no no no"), (4, "a b a b a b a b\tc\n c c c c c c")]
    got = {r.id: (r.found.collapsed, [tuple(x) for x in r.found.runs])
           for r in spark.createDataFrame(made, "id int, text string").select("id", periodic_runs(F.col("text")).alias("found")).collect()}
    assert got == {1: ("so it goes on", [(0, 15, 3)]), 2: ("no", [(0, 6, 1)]), 3: ("no no no no no", []),
                   4: ("a b c", [(0, 8, 2), (8, 7, 1)])}


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark).select("doc_id", periodic_runs(F.col("text")).alias("found"), "size", "row")
    rows = {r.doc_id: r.found for r in docs.where("doc_id IS NOT NULL").collect()}
    assert docs.count() == odd_documents(spark).count()
    for i, text in enumerate(odd_texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert [tuple(r) for r in rows[i].runs] == (brute_force(words) if len(words) < 500 else [])
        assert rows[i].runs or rows[i].collapsed == " ".join(words)
    assert no_documents(spark).select(periodic_runs(F.col("text"))).count() == 0
