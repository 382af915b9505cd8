"""Find benchmark items that stand inside longer documents.

A MinHash search for containment, partitioned by size.  Items are grouped into
classes by their number of shingles, doubling from class to class.  For a class of
up to ``n`` shingles, every document is covered by overlapping windows of ``2n``, so
that any passage as long as the item lies in one window that is not much larger
than the item.  Then contained items have a Jaccard similarity of at least 0.19 to
their window, whatever the document's length, and with ``PERMUTATIONS`` minima the
chance to miss one is below one in ten thousand.  Items of up to ``FEW`` shingles are
too small for their windows; a document must hold all of their shingles, so it is
looked up whether it holds the first.  Items shorter than a shingle are looked up
word by word, as a shingle of their own length.  Every other candidate is verified by
the exact share of its distinct shingles that the whole document holds.

Tasks get the items as a broadcast of at most ``BLOCK_BYTES``; a larger benchmark
is split into blocks, each with its own pass over the documents.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.text import mix, run_starts, shingle_hashes, split_words, text_slices
from churnkit.session import reliable_checkpoint

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
PERMUTATIONS = 48
FEW = 4
BLOCK_BYTES = 32 << 20
_FACTORS = mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64) << np.uint64(7)) | np.uint64(1)


def _matches(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of equal entries, as places in ``values`` and in the sorted ``keys``."""
    start = np.searchsorted(keys, values, "left")
    hit = np.flatnonzero(keys[np.minimum(start, len(keys) - 1)] == values)
    count = np.searchsorted(keys, values[hit], "right") - start[hit]
    return np.repeat(hit, count), np.repeat(start[hit] - np.cumsum(count) + count, count) + np.arange(count.sum())


class ItemIndex:
    """Minima and shingle sets of a block of items, by size class."""

    def __init__(self, item_ids: list, texts: pa.Array):
        hashes, edges = shingle_hashes(texts, SHINGLE_WORDS)
        self.item_ids = item_ids
        words = np.diff(split_words(texts)[1])
        self.short = {size: self._whole(texts, np.flatnonzero(words == size), size) for size in range(1, SHINGLE_WORDS) if size in words}
        self.shingles = [np.unique(hashes[a:b]) if n >= SHINGLE_WORDS else hashes[:0] for a, b, n in zip(edges[:-1], edges[1:], words)]
        classes: dict[int, list[int]] = {}
        few = [i for i, found in enumerate(self.shingles) if 0 < len(found) <= FEW]
        firsts = np.array([self.shingles[i][0] for i in few], np.uint64)
        self.few, self.firsts = np.array(few, np.int64)[np.argsort(firsts)], np.sort(firsts)
        for i, found in enumerate(self.shingles):
            if len(found) > FEW:
                classes.setdefault(max(3, int(len(found) - 1).bit_length()), []).append(i)
        self.classes = []
        for exponent, members in sorted(classes.items()):
            minima = np.array([[(self.shingles[i] * f).min() for i in members] for f in _FACTORS])
            order = np.argsort(minima, axis=1)
            self.classes.append((exponent, np.take_along_axis(minima, order, 1), np.array(members)[order]))

    @staticmethod
    def _whole(texts: pa.Array, items: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes of items that are ``size`` words long, and the items."""
        hashes, _ = shingle_hashes(texts.take(pa.array(items)), size)
        return np.sort(hashes), items[np.argsort(hashes)]

    def short_items(self, texts: pa.Array) -> np.ndarray:
        """Rows (text, item) of items shorter than a shingle that stand in a text."""
        found = [np.zeros((0, 2), np.int64)]
        for size, (wanted, items) in self.short.items():
            hashes, edges = shingle_hashes(texts, size)
            if len(hashes):
                at, places = _matches(wanted, hashes)
                found.append(np.column_stack([np.searchsorted(edges, at, "right") - 1, items[places]]))
        return np.unique(np.concatenate(found), axis=0)

    def candidates(self, hashes: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Rows (text, item) that share a minimum in some window, or the first shingle of a short item."""
        found = [np.zeros((0, 2), np.int64)]
        texts = np.flatnonzero(np.diff(edges))
        if len(self.few):
            at, items = _matches(self.firsts, hashes)
            found.append(np.column_stack([np.searchsorted(edges, at, "right") - 1, self.few[items]]))
        if not self.classes:
            return np.unique(found[-1], axis=0)
        levels = [(0, np.diff(edges)[texts])]
        for exponent, _, _ in self.classes:
            below, counts = levels[-1]
            levels.append((exponent, -(-counts // (1 << (exponent - below)))))
        cuts = [run_starts(counts, 1 << (exponent - below))
                for (below, counts), (exponent, _) in zip(levels[:-1], levels[1:])]
        owners = [np.repeat(texts, counts) for _, counts in levels[1:]]
        for p, factor in enumerate(_FACTORS):
            lows = hashes * factor
            for (_, minima, members), cut, owner in zip(self.classes, cuts, owners):
                lows = np.minimum.reduceat(lows, cut)
                windows = lows.copy()
                windows[:-1] = np.where(owner[:-1] == owner[1:], np.minimum(lows[:-1], lows[1:]), lows[:-1])
                at, items = _matches(minima[p], windows)
                found.append(np.column_stack([owner[at], members[p][items]]))
        return np.unique(np.concatenate(found), axis=0)

    def contained(self, texts: pa.Array) -> list[list[dict]]:
        """For each text the items it contains, with the share of their shingles that it holds."""
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        if not self.classes and not len(self.few) and not self.short:
            return out
        for low, high in text_slices(texts):
            for text, item in self.short_items(texts.slice(low, high - low)):
                out[low + text].append({"item_id": self.item_ids[item], "containment": 1.0})
            hashes, edges = shingle_hashes(texts.slice(low, high - low), SHINGLE_WORDS)
            if not len(hashes):
                continue
            for text, item in self.candidates(hashes, edges):
                wanted = self.shingles[item]
                share = float(np.isin(wanted, hashes[edges[text]:edges[text + 1]]).mean())
                if share >= MIN_CONTAINMENT:
                    out[low + text].append({"item_id": self.item_ids[item], "containment": share})
        return out


def _blocks(benchmark: DataFrame) -> list[DataFrame]:
    """The items in parts whose broadcasts stay within ``BLOCK_BYTES`` (8 bytes a word and the minima)."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) * 4 + PERMUTATIONS * 24
    parts = -(-(benchmark.agg(F.sum(size)).first()[0] or 0) // BLOCK_BYTES)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(parts, 1)))
    return [benchmark.where(part == b).select("item_id", "text") for b in range(parts)]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, containment) for every item of ``benchmark`` that a document contains.

    An item is contained if the document, ``docs`` (doc_id, text), holds at least
    0.8 of its distinct five-word shingles, lower-cased.  An item of fewer than five
    words is contained wherever its words stand in a row, so leave out items too short to
    mean a leak; items and texts that are null or blank match nothing.  Repeated documents or items give
    repeated rows.
    """
    return _leaks(docs, benchmark, F.col("doc_id"))


def _leaks(docs: DataFrame, benchmark: DataFrame, key: Column) -> DataFrame:
    """``benchmark_leaks`` with ``key`` in place of the document's id."""
    spark = docs.sparkSession
    id_type = benchmark.schema["item_id"].dataType.simpleString()

    def search(block: DataFrame) -> DataFrame:
        items = block.collect()
        index = spark.sparkContext.broadcast(
            ItemIndex([i["item_id"] for i in items], pa.array([i["text"] for i in items], pa.string())))

        @F.arrow_udf(f"array<struct<item_id: {id_type}, containment: double>>")
        def leaks(texts: pa.Array) -> pa.Array:
            kind = pa.list_(pa.struct([("item_id", _arrow_type(id_type)), ("containment", pa.float64())]))
            return pa.array(index.value.contained(texts), kind)

        return docs.select(key, F.inline(leaks("text")))

    none = docs.select(key, F.lit(None).cast(id_type).alias("item_id"), F.lit(0.0).alias("containment")).limit(0)
    return reduce(DataFrame.unionAll, [search(b) for b in _blocks(benchmark)] or [none])


def _arrow_type(name: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[name]


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, any others) whose text contains no item of ``benchmark``.

    Only the text decides, so rows that share an id or have none are judged separately.
    """
    text_key = F.xxhash64("text").alias("text_key")
    leaking = reliable_checkpoint(_leaks(docs, benchmark, text_key).select("text_key").distinct(), "leaks")
    rows = docs.select(F.struct("*").alias("row"), text_key)
    return rows.join(leaking, "text_key", "left_anti").select("row.*")
