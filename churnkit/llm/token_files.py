"""Token ids of a corpus in ORC files, in ascending order of document.

ORC stores the ids run-length encoded, keeps minimum and maximum of the document
ids for every stripe and row group, and has Bloom filters on them.  So tasks can
read stripes in parallel, and a look-up of a few documents skips all others.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.llm.text import split_words, text_slices

END_ID = 1
ROW_GROUP = 1000
MAX_KNOWN = 1_000_000
#: Letters whose lower case is one character, and a mark that stands alone.
_PLAIN = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
_MARKS = ["", ".", ","]


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``lengths`` of them, end to end."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class TextEncoder:
    """Encodes whole texts with a ``tokenizers`` file and remembers the ids of the first ``MAX_KNOWN`` distinct words.

    That needs a tokenizer which never joins characters across white space; with any other, texts
    are encoded one by one.  If the tokenizer always lower-cases words of Latin letters and splits
    off a full stop or comma behind them, such words are looked up in lower case without the mark.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = (self._pieces("Ab c\n1") == self._pieces("Ab") + self._pieces("c") + self._pieces("1")
                        and not any(re.search(r"\s", t) for t in added))
        # Some tokenizers spell letters outside ASCII by their bytes.
        self.spelled = {ord(c): "".join(self._pieces(c)) for c in map(chr, range(0xDF, 0x100)) if c.isalpha()}
        self.plain = (self.by_word and self._pieces("AÉb.") == ["aéb".translate(self.spelled), "."] and self._pieces("Ab,") == ["ab", ","]
                      and not any(re.match(_PLAIN, t) for t in added))
        self.words = pa.array([], pa.string())
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)
        marks = self._encode(_MARKS) if self.plain else [()]
        self.mark_ids, self.mark_sizes = np.array([m[0] if m else 0 for m in marks], np.int32), np.array([len(m) for m in marks])

    def _pieces(self, text: str) -> list[str]:
        t = self.tokenizer
        text = t.normalizer.normalize_str(text) if t.normalizer else text
        return [p for p, _ in t.pre_tokenizer.pre_tokenize_str(text)] if t.pre_tokenizer else [text]

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _new_ids(self, words: pa.Array) -> list[list[int]]:
        """Ids of words not met before; plain ones skip the search for pieces."""
        if not self.plain:
            return self._encode(words.to_pylist())
        plain = pc.match_substring_regex(words, _PLAIN)
        tokenize = self.tokenizer.model.tokenize
        known = iter([[t.id for t in tokenize(w.translate(self.spelled))] for w in words.filter(plain).to_pylist()])
        others = iter(self._encode(words.filter(pc.invert(plain)).to_pylist()))
        return [next(known if p else others) for p in plain.to_pylist()]

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For distinct words, where each one's ids start and how many there are, and the ids themselves."""
        place = pc.index_in(words, value_set=self.words)
        new = words.filter(place.is_null())
        found = self._new_ids(new)
        starts = np.append(self.starts, self.starts[-1] + np.cumsum([len(f) for f in found], dtype=np.int64))
        ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.int32))
        at = np.array(place.fill_null(0), np.int64)
        at[np.asarray(place.is_null())] = len(self.words) + np.arange(len(new))
        room = max(MAX_KNOWN - len(self.words), 0)
        self.words = pa.concat_arrays([self.words, new[:room]])
        self.starts = starts[:len(self.words) + 1]
        self.ids = ids[:self.starts[-1]]
        return starts[at], starts[at + 1] - starts[at], ids

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each distinct word, and all of them end to end."""
        mark = np.zeros(len(words), np.int64)
        if self.plain:
            plain = pc.match_substring_regex(words, _PLAIN)
            for code, sign in enumerate(_MARKS[1:], 1):
                mark[np.asarray(pc.and_(plain, pc.ends_with(words, sign)))] = code
            words = pc.if_else(plain, pc.utf8_rtrim(pc.utf8_lower(words), ".,"), words)
        coded = words.dictionary_encode()
        place = coded.indices.to_numpy(zero_copy_only=False)
        starts, sizes, ids = self._look_up(coded.dictionary)
        starts, sizes, extra = starts[place], sizes[place], self.mark_sizes[mark]
        out = np.empty((sizes + extra).sum(), np.int32)
        ends = np.cumsum(sizes + extra)
        out[_ragged(ends - sizes - extra, sizes)] = ids[_ragged(starts, sizes)]
        out[ends[extra > 0] - 1] = self.mark_ids[mark[extra > 0]]
        return sizes + extra, out

    def encode(self, texts: pa.Array, end_id: int = END_ID) -> pa.Array:
        """Ids of every text and ``end_id`` behind them; a null text has only the end."""
        parts = [self._slice(texts.slice(low, high - low), end_id) for low, high in text_slices(texts, 8 << 20)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    def _slice(self, texts: pa.Array, end_id: int) -> pa.Array:
        if not self.by_word:
            return pa.array([(*ids, end_id) for ids in self._encode(pc.fill_null(texts, "").to_pylist())], pa.list_(pa.int32()))
        words, starts = split_words(texts)
        coded = words.dictionary_encode()
        sizes, ids = self._word_ids(coded.dictionary)
        sizes, ids = np.append(sizes, 1), np.append(ids, np.int32(end_id))
        codes = np.insert(coded.indices.to_numpy(zero_copy_only=False), starts[1:], len(sizes) - 1)
        lengths = sizes[codes]
        flat = ids[_ragged((np.cumsum(sizes) - sizes)[codes], lengths)]
        text_ends = np.cumsum(lengths)[starts[1:] + np.arange(len(texts))]
        return pa.ListArray.from_arrays(pa.array(np.append(0, text_ends), pa.int32()), pa.array(flat, pa.int32()))


@lru_cache(maxsize=2)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def token_ids(text: Column, tokenizer_path: str, end_id: int = END_ID) -> Column:
    """Token ids of a text column as an array; every worker reads the tokenizer file once."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encoder(tokenizer_path).encode(texts, end_id)

    return encode(text)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Write (doc_id, ids) of all rows of ``docs`` (doc_id, text) to new ORC files, ordered within and across files.

    Null texts count as empty and have only the end id; rows without an id come
    first, and rows that repeat an id stay next to each other.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.select("doc_id", token_ids(F.col("text"), tokenizer_path, end_id).alias("ids"))
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
     .option("orc.row.index.stride", str(ROW_GROUP)).option("orc.compress", "ZSTD").orc(path))


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """(doc_id, ids) from token files; with ``doc_ids``, only those documents, skipping other stripes and row groups."""
    tokens = spark.read.orc(path)
    return tokens if doc_ids is None else tokens.where(F.col("doc_id").isin(doc_ids))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in token files.

    ``start`` counts the ids of all documents before it.  Documents are counted up
    within their file, and files, in the order of their first documents, start
    where the ones before them end.  The checksum is taken over the ids as
    little-endian unsigned 32-bit integers.
    """
    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        values = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        edges = ids.offsets.to_numpy()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(edges[:-1], edges[1:])], pa.int64())

    rows = spark.read.orc(path).select(
        "doc_id", F.col("_metadata.file_name").alias("file"), F.size("ids").cast("long").alias("n_tokens"),
        checksum("ids").alias("ids_crc32"))
    in_file = Window.partitionBy("file").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = (spark.read.orc(path).groupBy(F.col("_metadata.file_name").alias("file"))
             .agg(F.sum(F.size("ids")).alias("n"), F.min("doc_id").alias("first"))
             .select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start")))
    return (rows.withColumn("in_file", F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0))).join(files, "file")
            .select("doc_id", (F.col("file_start") + F.col("in_file")).alias("start"), "n_tokens", "ids_crc32"))
