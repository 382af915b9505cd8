from __future__ import annotations

import random
import re

import pytest

from churnkit.llm.repeated_lines import without_repeated_lines
from tests.conftest import data
from tests.llm.rows import no_documents, odd_documents, sentence


SPACE, WORD = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]+"


def brute_force(rows: set[tuple], min_words: int) -> dict[tuple, tuple]:
    """Text and number of deleted lines of every row: every window of words is compared with all that came before."""
    seen: dict[tuple, tuple] = {}
    out = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        lines = [re.findall(f"{SPACE}*{WORD}{SPACE}*", line) for line in (row[1] or "").split("\n")]
        words = [piece.strip(" \t\v\f\r") for line in lines for piece in line]
        gone: set[int] = set()
        for a in range(len(words) - min_words + 1):
            first = seen.setdefault(tuple(words[a:a + min_words]), (row, a))
            if first[0] != row or a >= first[1] + min_words:
                gone |= set(range(a, a + min_words))
        kept, at = [], 0
        for text, line in zip((row[1] or "").split("\n"), lines):
            left = [piece for i, piece in enumerate(line, at) if i not in gone]
            at += len(line)
            if left or not line and not {at - 1, at} <= gone:
                kept.append("".join(left) if line else text)
        out[row] = (None if row[1] is None else "\n".join(kept), len(lines) - len(kept))
    return out


def compare(docs, min_words: int) -> int:
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    cleaned = brute_force(set(rows), min_words)
    wanted = [(r[0], *cleaned[r]) for r in rows]
    got = [tuple(r) for r in without_repeated_lines(docs, min_words).collect()]
    assert sorted(got, key=str) == sorted(wanted, key=str)
    return sum(w[2] for w in wanted)


@pytest.mark.parametrize("min_words", [8, 50])
def test_shuffled_passages_equal_a_comparison_of_all_stretches(spark, min_words):
    pick = random.Random(min_words)
    lines = [sentence(i, pick.choice([1, 2, 5, 9, 20, 60])) for i in range(40)] + ["", "  "]
    docs = []
    for i in range(50):
        at = [pick.randint(0, 36) for _ in range(3)]
        docs.append((i, "\n".join(x for a in at for x in lines[a:a + pick.randint(1, 5)] + [pick.choice(lines)])))
    assert compare(spark.createDataFrame(docs, "doc_id long, text string"), min_words)


def test_passages_that_start_and_end_inside_lines(spark):
    """Invented texts: a passage around whole lines, one without any whole line, and one that repeats at once."""
    shared = [sentence(i, n) for i, n in enumerate([20, 4, 21, 14])]
    inner = sentence(9, 55)
    docs = [(1, "\n".join([sentence(20, 9) + " " + shared[0], *shared[1:3], shared[3] + " " + sentence(21, 9), "", "end"])),
            (2, "\n".join(["top", sentence(22, 9) + " " + shared[0], *shared[1:3], shared[3] + " " + sentence(23, 9)])),
            (3, sentence(24, 30) + " " + inner + " " + sentence(25, 30)), (4, sentence(26, 7) + " " + inner + " " + sentence(27, 8)),
            (5, "again " * 130), (6, sentence(28, 5) + "\n" + inner + "\n\n" + sentence(29, 5) + " " + inner)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    compare(table, 50)
    texts = {r["doc_id"]: r["text"] for r in without_repeated_lines(table).collect()}
    assert texts[2] == f"top\n{sentence(22, 9)} \n{sentence(23, 9)}"
    assert texts[4] == f"{sentence(26, 7)} {sentence(27, 8)}"


def test_given_and_odd_documents(spark):
    assert compare(spark.read.parquet(f"{data('sf0.001')}/documents.parquet"), 50)
    compare(odd_documents(spark), 50)
    odd = odd_documents(spark)
    assert without_repeated_lines(odd).count() == odd.count()
    assert without_repeated_lines(no_documents(spark)).count() == 0


def test_texts_never_leave_the_jvm(spark, monkeypatch):
    passage = sentence(1, 60)
    docs = spark.createDataFrame([(1, passage), (2, f"{sentence(2, 9)} {passage}")], "doc_id long, text string")

    def refuse(*_, **__):
        raise AssertionError("texts are passed to Python workers")

    for name in ("mapInArrow", "mapInPandas"):
        monkeypatch.setattr(type(docs), name, refuse)
    assert sorted(r["text"] for r in without_repeated_lines(docs).collect()) == sorted([passage, f"{sentence(2, 9)} "])
