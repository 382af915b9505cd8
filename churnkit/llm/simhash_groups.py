"""Near-duplicate documents by SimHash, with a covering code as meeting points.

Every text gets a 64-bit fingerprint; two fingerprints link if they differ in at
most ``MAX_BITS`` bits.  To find the links without comparing everything, the
fingerprint is cut into two halves: of three differing bits, one half has at most
one.  In each half the words of the perfect Hamming code over 31 bits are the
anchors.  Every 31-bit value lies within covering radius 1 of exactly one anchor,
its home; a value one bit away lies within 1 + 1 = 2 of that anchor.  So each
fingerprint is copied to the 16 anchors within 2 bits and compared there with the
fingerprints at home.  That is 32 copies per distinct fingerprint, spread over
2 x 2^26 anchors, at any table size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.components import connected_components
from churnkit.llm.text import shingle_ranges, split_words, text_slices
from churnkit.session import reliable_checkpoint

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
_PIECE = 1 << 16


def _bit_votes(hashes: np.ndarray, first: int, edges: np.ndarray, votes: np.ndarray) -> None:
    """Add the set bits of shingles ``first``, ``first + 1``, ... to the votes of their texts."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    low = np.searchsorted(edges, first, "right") - 1
    high = np.searchsorted(edges, first + len(hashes), "left")
    texts = low + np.flatnonzero(np.diff(np.clip(edges[low:high + 1], first, first + len(hashes))))
    votes[texts] += np.add.reduceat(bits, np.maximum(edges[texts] - first, 0), axis=0, dtype=np.int64)


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text as an unsigned 64-bit number; zero for null, empty or blank texts."""
    out = np.zeros(len(texts), np.uint64)
    for low, high in text_slices(texts):
        words, starts = split_words(pc.ascii_lower(texts.slice(low, high - low)))
        first, last, edges = shingle_ranges(starts, shingle_words)
        if not len(first):
            continue
        one = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
        joined = memoryview(pc.binary_join(one, " ")[0].as_buffer())
        lengths = np.asarray(pc.binary_length(words), dtype=np.int64)
        begins = np.cumsum(lengths + 1) - lengths - 1
        votes = np.zeros((high - low, 64), np.int64)
        for at in range(0, len(first), _PIECE):
            ends = last[at:at + _PIECE]
            spans = zip(begins[first[at:at + _PIECE]].tolist(), (begins[ends] + lengths[ends]).tolist())
            digest = xxhash.xxh64_intdigest
            hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, len(ends))
            _bit_votes(hashes, at, edges, votes)
        majority = 2 * votes > np.diff(edges)[:, None]
        out[low:high] = np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()
    return out


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column as a (signed) long."""
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts, shingle_words).view(np.int64))

    return simhash(text)


def _anchors(half: Column) -> Column:
    """All Hamming code words within two bits of a 31-bit value; the first is within one bit.

    The exclusive-or of the positions of the set bits is zero for code words only.
    Flipping position p changes it by p, so the flips {i, j} with i ^ j equal to
    the value's own sum lead to code words; position 0 stands for no flip.
    """
    parity = [F.bit_count(half.bitwiseAND(F.lit(sum(1 << (p - 1) for p in range(1, 32) if p >> b & 1)))) % 2
              for b in range(5)]
    syndrome = sum((p * (1 << b) for b, p in enumerate(parity)), F.lit(0)).cast("int")
    flips = F.array(*[F.lit((1 << i) >> 1) for i in range(32)])

    def flipped(s: Column) -> Column:
        partners = F.filter(F.sequence(F.lit(0), F.lit(31)), lambda i: (i < i.bitwiseXOR(s)) | ((i == 0) & (s == 0)))
        return F.transform(partners, lambda i: half.bitwiseXOR(F.get(flips, i)).bitwiseXOR(
            F.get(flips, i.bitwiseXOR(s))))

    return F.element_at(F.transform(F.array(syndrome), flipped), 1)


def _at_anchors(codes: DataFrame) -> DataFrame:
    """One row per fingerprint, half and anchor within two bits; ``home`` marks the nearest anchor."""
    halves = codes.withColumn("half", F.explode(F.array(F.lit(0), F.lit(1))))
    value = F.when(F.col("half") == 0, F.col("code")).otherwise(F.shiftrightunsigned("code", 32))
    halves = halves.withColumn("value", value.bitwiseAND(F.lit((1 << 31) - 1)).cast("int"))
    return halves.select("*", F.posexplode(_anchors(F.col("value"))).alias("place", "anchor")).drop("value")


def _links(codes: DataFrame) -> DataFrame:
    """Pairs of different fingerprints (a, b) that differ in at most ``MAX_BITS`` bits."""
    near = _at_anchors(codes).alias("near")
    home = _at_anchors(codes).where("place = 0").alias("home")
    apart = F.bit_count(F.col("near.code").bitwiseXOR(F.col("home.code")))
    return (near.join(home, ["half", "anchor"]).where(apart.between(1, MAX_BITS))
            .select(F.col("near.code").alias("a"), F.col("home.code").alias("b")))


def _first_of_group(coded: DataFrame, place: Column) -> DataFrame:
    """(code, first) for every fingerprint of ``coded``: the smallest ``place`` among all rows its links reach.

    Rows are reduced to one per fingerprint before anything is compared or joined.
    """
    lowest = coded.groupBy("code").agg(F.min(place).alias("lowest"))
    components = connected_components(_links(lowest.select("code"))).withColumnRenamed("node", "code")
    labelled = lowest.join(components, "code", "left").withColumn("component", F.coalesce("component", "code"))
    firsts = labelled.groupBy("component").agg(F.min("lowest").alias("first"))
    return labelled.join(firsts, "component").select("code", "first")


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, code, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links of at most three bits
    reach.  Copies share a fingerprint and are compared once.  Null and blank
    texts have fingerprint zero and link like any other; a row without an id gets
    its group's smallest id, or null if no member has one.  Other columns are
    ignored and repeated rows give repeated results.
    """
    coded = reliable_checkpoint(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("code")), "codes")
    return (coded.join(_first_of_group(coded, F.col("doc_id")), "code")
            .select("doc_id", "code", F.col("first").alias("component_id")))


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of ``docs`` (doc_id, text, any others) for each near-duplicate group: the one with the smallest id.

    A row without an id stays only where no member of its group has one.  Rows are
    told apart by id and text, so different texts under one id are judged
    separately, and of rows that repeat both one stays.
    """
    row_key = F.xxhash64("doc_id", "text").alias("row_key")
    coded = reliable_checkpoint(
        docs.select("doc_id", row_key, fingerprint(F.col("text"), shingle_words).alias("code")), "codes")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    kept = _first_of_group(coded, place).select("first.row_key").distinct()
    rows = docs.select(F.struct("*").alias("row"), row_key)
    return rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")
