"""Nearest neighbours by cosine from randomly rotated one-bit codes.

Unit vectors are rotated at random into ``CODE_BITS`` dimensions and only the signs
are kept, with one correction scalar: the inner product of the vector with its own
sign code.  From these the inner product with a query is estimated without bias,
and its error is bounded by the scalar.  A vector is compared exactly only where
estimate plus bound reaches the query's worst neighbour so far.

The stated queries are sent to the tasks in blocks of ``QUERY_BLOCK``, each with its own
pass over the vectors; tasks return their best few per query.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CODE_BITS = 256
BOUND = 3.0
QUERY_BLOCK = 8192
CHUNK = 2048
SEED = 7
RESULT = "query_id long, vec_id long, score double"


def rotation(dimensions: int, bits: int = CODE_BITS, seed: int = SEED) -> np.ndarray:
    """``dimensions`` orthonormal rows in a space of at least ``bits`` dimensions, the same in every process."""
    bits = max(bits, -(-dimensions // 8) * 8)
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, dimensions)))
    return (q * np.sign(np.diag(r))).T


def encode(units: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign codes of unit vectors, and each vector's inner product with its own normalised code."""
    rotated = units @ turn
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / np.sqrt(turn.shape[1])


def estimate(codes: np.ndarray, own: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products (vectors x rotated queries) and the error bound of each vector."""
    bits = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=bits).astype(np.float32) * 2 - 1
    found = (signs @ queries.T.astype(np.float32)) / (np.sqrt(bits) * own[:, None]).astype(np.float32)
    return found, BOUND * np.sqrt(np.maximum(1 - own ** 2, 0)) / own / np.sqrt(bits - 1)


def unit_vectors(column: pa.Array, dimensions: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and vectors, in double precision, that can have a cosine: all numbers finite, not all zero."""
    rows = [(i, np.array(v, dtype=np.float64)) for i, v in enumerate(column.to_pylist()) if v]
    dimensions = dimensions or (len(rows[0][1]) if rows else 0)
    rows = [(i, v) for i, v in rows if len(v) == dimensions and np.isfinite(v).all() and v.any()]
    return np.array([i for i, _ in rows], np.int64), np.array([v for _, v in rows]).reshape(len(rows), -1)


class _Nearest:
    """The best ``k`` vectors of each query among those seen so far."""

    def __init__(self, query_ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.k = query_ids, k
        self.vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.turn = rotation(vectors.shape[1])
        self.rotated = self.vectors @ self.turn
        self.scores = np.full((len(query_ids), k), -np.inf)
        self.found = np.full((len(query_ids), k), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        codes, own = encode(units, self.turn)
        guess, bound = estimate(codes, own, self.rotated)
        if np.isinf(self.scores[:, -1]).any():
            first = np.argpartition(-guess, min(2 * self.k, len(ids)) - 1, axis=0)[:2 * self.k]
            self._compare(first.T.ravel(), np.repeat(np.arange(len(self.ids)), first.shape[0]), ids, units)
        vector, query = np.nonzero(guess + bound[:, None] >= self.scores[:, -1].astype(np.float32) - 1e-6)
        self._compare(vector, query, ids, units)

    def _compare(self, vector: np.ndarray, query: np.ndarray, ids: np.ndarray, units: np.ndarray) -> None:
        """Take exact scores of the given pairs and keep each query's best; ties go to the smaller id."""
        scores = np.einsum("ij,ij->i", units[vector], self.vectors[query])
        good = (scores >= self.scores[query, -1]) & (ids[vector] != self.ids[query])
        vector, query, scores = vector[good], query[good], scores[good]
        touched = np.unique(query)
        query = np.concatenate([query, np.repeat(touched, self.k)])
        scores = np.concatenate([scores, self.scores[touched].ravel()])
        found = np.concatenate([ids[vector], self.found[touched].ravel()])
        order = np.lexsort((-scores, found, query))
        query, scores, found = query[order], scores[order], found[order]
        fresh = np.append(True, (query[1:] != query[:-1]) | (found[1:] != found[:-1]) | np.isinf(scores[1:]))[:len(query)]
        query, scores, found = query[fresh], scores[fresh], found[fresh]
        order = np.lexsort((found, -scores, query))
        query, scores, found = query[order], scores[order], found[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = place < self.k
        self.scores[query[best], place[best]] = scores[best]
        self.found[query[best], place[best]] = found[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` its ``k`` nearest rows of ``vectors``.

    Both have (vec_id, embedding).  ``score`` is the cosine of the original vectors in
    double precision; ties go to the smaller id, and a query never finds its own id.
    Vectors that are null, zero, or hold null or non-finite numbers take no part, nor
    do those of another length than the query block's first.  With fewer candidates
    than ``k`` all are returned.  An id that repeats counts once, with its best score;
    as a query it stands for the smallest of its vectors.
    """
    spark = vectors.sparkSession
    queries = queries.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks = -(-queries.count() // QUERY_BLOCK)

    def search(block: int) -> DataFrame | None:
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "embedding").toArrow()
        rows, found = unit_vectors(part["embedding"].combine_chunks())
        if not len(rows):
            return None
        sent = spark.sparkContext.broadcast((part["vec_id"].to_numpy()[rows], found))

        def scan(batches):
            query_ids, wanted = sent.value
            best = _Nearest(query_ids, wanted, k)
            for batch in batches:
                rows, own = unit_vectors(batch.column("embedding"), wanted.shape[1])
                ids = batch.column("vec_id").to_numpy(zero_copy_only=False)[rows]
                for at in range(0, len(rows), CHUNK):
                    best.add(ids[at:at + CHUNK], own[at:at + CHUNK])
            query, place = np.nonzero(np.isfinite(best.scores))
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_ids[query]), pa.array(best.found[query, place]), pa.array(best.scores[query, place])],
                names=["query_id", "vec_id", "score"])

        return vectors.where("vec_id IS NOT NULL").select("vec_id", "embedding").mapInArrow(scan, RESULT)

    parts = [p for p in map(search, range(blocks)) if p is not None]
    none = spark.createDataFrame([], RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = reduce(DataFrame.unionAll, parts or [none]).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return (found.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
