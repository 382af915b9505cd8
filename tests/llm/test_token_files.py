from __future__ import annotations

import os
import struct
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from churnkit.llm.token_files import END_ID, TextEncoder, read_tokens, token_index, write_token_files
from tests.conftest import data
from tests.llm.rows import no_documents, odd_documents, odd_texts

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ENCODER, PLAIN = TextEncoder(WORD_BPE), Tokenizer.from_file(WORD_BPE)
PARTS = st.sampled_from(["The", "it's", "don't", "'S", "é", "É", "<|endoftext|>", "<|ENDOFTEXT|>", "a<|endoftext|>b", ".", ",", "...", "x.,",
                         "3.14", "Straße", "İ", " ", " ", "\x1c", "\x85", "‍", "😀", "ab.cd", "A,", "\x00", "ﬁ", "Σας"])


def plain_ids(text: str | None, tokenizer=PLAIN) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.one_of(PARTS, st.text(max_size=6), st.sampled_from([" ", "\n", "\t", "  "]))).map("".join), max_size=4))
def test_words_encoded_once_give_the_ids_of_the_whole_text(texts):
    assert ENCODER.encode(pa.array(texts, pa.string())).to_pylist() == [plain_ids(t) for t in texts]


def test_tokenizers_that_keep_spaces_encode_whole_texts():
    encoder = TextEncoder(BYTE_BPE)
    assert not encoder.by_word
    assert encoder.encode(pa.array(odd_texts(), pa.string())).to_pylist() == [
        plain_ids(t, Tokenizer.from_file(BYTE_BPE)) for t in odd_texts()]


@pytest.mark.parametrize("table", ["given", "odd", "empty"])
def test_files_give_back_all_ids_in_order(spark, scratch, table):
    docs = {"given": lambda: spark.read.parquet(f"{data('sf0.001')}/documents.parquet"),
            "odd": lambda: odd_documents(spark), "empty": lambda: no_documents(spark)}[table]()
    path = os.path.join(scratch, "tokens")
    write_token_files(docs, path, WORD_BPE)
    wanted = [(r["doc_id"], plain_ids(r["text"])) for r in docs.select("doc_id", "text").collect()]
    assert sorted(((r[0], r[1]) for r in read_tokens(spark, path).collect()), key=str) == sorted(wanted, key=str)
    index = sorted(token_index(spark, path).collect(), key=lambda r: r["start"])
    ids = [r["doc_id"] for r in index]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    assert [r["start"] for r in index] == [sum(r["n_tokens"] for r in index[:i]) for i in range(len(index))]
    checks = [(i, len(t), zlib.crc32(struct.pack(f"<{len(t)}I", *t))) for i, t in wanted]
    assert sorted(((r[0], r[2], r[3]) for r in index), key=str) == sorted(checks, key=str)


def test_single_documents_can_be_looked_up(spark, scratch):
    docs = spark.read.parquet(f"{data('sf0.001')}/documents.parquet")
    path = os.path.join(scratch, "tokens")
    write_token_files(docs, path, WORD_BPE)
    found = read_tokens(spark, path, [5, 17])
    assert {r["doc_id"]: r["ids"] for r in found.collect()} == {
        r["doc_id"]: plain_ids(r["text"]) for r in docs.where("doc_id IN (5, 17)").collect()}
    assert "PushedFilters: [In(doc_id" in found._jdf.queryExecution().toString()
