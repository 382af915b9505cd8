from __future__ import annotations

import os
import random
import re
from functools import lru_cache
from math import exp

import pyarrow as pa
from tokenizers.models import Unigram

from churnkit.llm.token_counts import UNKNOWN_PENALTY, WORD_START, UnigramCounter, learn_scores, token_count
from tests.conftest import data
from tests.llm.rows import no_documents, odd_documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def best_split(word: str, pieces: dict[str, float]) -> int:
    """Tokens of the best of all segmentations, tried one by one from the end of the word."""
    unknown = min(pieces.values()) - UNKNOWN_PENALTY

    @lru_cache(maxsize=None)
    def rest(at: int) -> tuple[float, int]:
        if at == len(word):
            return 0.0, 0
        score, count = rest(at + 1)
        options = [(score + unknown, count - len(word[at].encode()))]
        for end in range(at + 1, len(word) + 1):
            if word[at:end] in pieces:
                score, count = rest(end)
                options.append((score + pieces[word[at:end]], count - 1))
        return max(options)

    return -rest(0)[1]


def test_counts_equal_a_search_of_all_segmentations():
    pick = random.Random(2)
    letters = "abcé"
    pieces = {"".join(pick.choice(letters + WORD_START) for _ in range(pick.randint(1, 4))): float(-pick.randint(1, 9)) for _ in range(60)}
    words = sorted({"".join(pick.choice(letters + "z") for _ in range(pick.randint(1, 12))) for _ in range(400)}, key=hash)
    assert UnigramCounter(pieces).word_counts(words) == [best_split(WORD_START + w, pieces) for w in words]


def test_counts_equal_those_of_a_unigram_tokenizer(spark):
    docs = spark.read.parquet(f"{data('sf0.001')}/documents.parquet").unionByName(odd_documents(spark).select("doc_id", "text"), allowMissingColumns=True)
    scores = learn_scores(docs, MODEL)
    assert abs(sum(map(exp, scores.values())) - 1) < 1e-9
    worst = min(scores.values())
    plain = Unigram([("<unk>", worst), *scores.items(), *[(f"<0x{b:02X}>", worst) for b in range(256)]], unk_id=0, byte_fallback=True)
    rows = docs.select("text", token_count(docs.text, scores, spark)).collect()
    assert [r[1] for r in rows] == [sum(len(plain.tokenize(WORD_START + w)) for w in re.findall(r"[^\x20\x09-\x0D]+", r[0] or "")) for r in rows]


def test_remembered_words_count_alike():
    pieces = {WORD_START + "a": -1.0, "b": -2.0, "ab": -2.5}
    counter, texts = UnigramCounter(pieces), ["ab abb", None, "b ab", "abb c"]
    wanted = [sum(best_split(WORD_START + w, pieces) for w in (t or "").split()) for t in texts]
    assert [counter.text_counts(pa.array(texts)).tolist() for _ in range(2)] == [wanted] * 2


def test_empty_tables(spark):
    empty = no_documents(spark)
    scores = learn_scores(empty, MODEL)
    assert len(set(scores.values())) == 1 and empty.select(token_count(empty.text, scores, spark)).count() == 0
