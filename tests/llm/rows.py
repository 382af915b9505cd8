"""Small document tables made up for the tests, with every kind of odd row."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size int, code string, row string"


def sentence(seed: int, words: int) -> str:
    """Invented words, the same for the same seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghiklmnoprstu") for _ in range(pick.randint(2, 8))) for _ in range(words))


def odd_texts() -> list[str | None]:
    long = "\n".join(sentence(100 + i, 12) for i in range(1500))
    return [None, "", " \t\n", "a", "one two", sentence(1, 60), sentence(1, 60), sentence(1, 60) + " more", sentence(2, 80),
            "Grüße aus ÄÖÜ im Grünen, déjà vu!", "12 + 34 = 46", "\n\n\n", "!!! ??? ...", long, "tab\tsplit\x0bwords\x0c here",
            "same same same same same same same", None]


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null and blank texts, copies, a long text, null ids and sources, a repeated row, and columns with common names."""
    rows = [(i, t, "en" if i % 3 else None, None if i % 5 == 0 else f"s{i % 4}", None, i, "x", "y")
            for i, t in enumerate(odd_texts())]
    rows += [rows[5], (None, sentence(1, 60), None, None, None, 1, None, None), (None, None, None, None, None, 1, None, None)]
    return spark.createDataFrame(rows, DOCUMENTS)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], DOCUMENTS)
