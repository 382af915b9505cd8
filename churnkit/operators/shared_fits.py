"""Elastic-net logistic regressions of many candidates on the same rows.

The objective is that of ``churnkit.operators.training``.  Each pass over the rows
sums loss, gradient and curvature of all candidates together, and every candidate
then takes a Newton step to the minimum of its own penalised quadratic model.  A
grid so needs about as many passes as its slowest candidate has steps (five to ten),
and nothing is cached.  One row of model-sized sums per task reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A step this small, in standard deviations of the inputs, is the last one.
LAST_STEP = 1e-6
# Rows measured at a time, so that their products stay in the processor's cache.
CHUNK = 2000


@dataclass(frozen=True)
class LinearFit:
    coefficients: DenseVector
    intercept: float


def _measure(points: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> Callable:
    """Sums over a task's rows, one column per point: loss, gradient, then the upper half of the curvature."""
    above, right = np.triu_indices(len(points))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((1 + len(points) + len(above), points.shape[1]))
        for batch in batches:
            columns = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            for low in range(0, len(columns), CHUNK):
                part = columns[low:low + CHUNK]
                y = part[:, -1:]
                x = np.hstack([(part[:, :-1] - centre) / scale, np.ones_like(y)])
                margin = x @ points
                tail = np.exp(-np.abs(margin))
                p = np.where(margin >= 0, 1.0, tail) / (1.0 + tail)
                sums[0] += (np.maximum(margin, 0.0) + np.log1p(tail) - y * margin).sum(axis=0)
                sums[1:1 + len(points)] += x.T @ (p - y)
                sums[1 + len(points):] += (x[:, above] * x[:, right]).T @ (p * (1.0 - p))
        yield pa.RecordBatch.from_arrays([pa.array([sums.ravel()])], names=["sums"])

    return measured


def _newton_step(at: np.ndarray, slope: np.ndarray, curve: np.ndarray, l1: np.ndarray, l2: np.ndarray) -> np.ndarray:
    """The step to the minimum of the quadratic model plus penalty, found one coordinate after the other."""
    new, slope = at.copy(), slope.copy()
    for _ in range(10_000):
        largest = 0.0
        for j in range(len(at)):
            if curve[j, j] <= 0.0:  # a constant input
                continue
            pull = curve[j, j] * new[j] - slope[j]
            move = np.sign(pull) * max(abs(pull) - l1[j], 0.0) / (curve[j, j] + l2[j]) - new[j]
            # The slope of the quadratic model follows the move; the ridge part is in the divisor.
            slope += curve[:, j] * move
            new[j] += move
            largest = max(largest, abs(move))
        if largest < 1e-12:
            break
    return new - at


class _Search:
    """One candidate's way to its minimum, in standardised inputs with the intercept last."""

    def __init__(self, candidate, shift: np.ndarray):
        size = len(shift)
        # Without an intercept the centring of the inputs has to be undone.
        self.basis = np.eye(size + 1) if candidate.fit_intercept else np.vstack([np.eye(size), shift])
        penalised = np.arange(self.basis.shape[1]) < size
        self.l1 = penalised * candidate.reg_param * candidate.elastic_net_param
        self.l2 = penalised * candidate.reg_param * (1.0 - candidate.elastic_net_param)
        self.steps_left = candidate.max_iter
        self.found = self.trial = np.zeros(self.basis.shape[1])
        self.value, self.gain, self.done = np.inf, 0.0, False

    def penalty(self, at: np.ndarray) -> float:
        return float(self.l1 @ np.abs(at) + self.l2 @ at ** 2 / 2)

    def advance(self, loss: float, slope: np.ndarray, curve: np.ndarray) -> None:
        """Take the trial point if it is an improvement, else half the step; then choose the next one."""
        value = loss + self.penalty(self.trial)
        if value > self.value + 1e-4 * self.gain + 1e-13:
            self.trial, self.gain = (self.found + self.trial) / 2, self.gain / 2
            self.done = bool(np.abs(self.trial - self.found).max() < LAST_STEP)
            return
        self.found, self.value = self.trial, value
        if self.steps_left <= 0 or not np.isfinite(value):
            self.done = True
            return
        slope, curve = self.basis.T @ slope, self.basis.T @ curve @ self.basis
        step = _newton_step(self.found, slope, curve, self.l1, self.l2)
        self.steps_left -= 1
        self.trial = self.found + step
        self.gain = float(slope @ step) + self.penalty(self.trial) - self.penalty(self.found)
        if np.abs(step).max() < LAST_STEP:
            self.found, self.done = self.trial, True


def fit_many(df: DataFrame, features: list[str], candidates: list, label: str = "target") -> list[LinearFit]:
    """Fit every candidate on the numeric columns ``features``, which hold no null or NaN.

    ``df`` is read once for its means and deviations and once per step, so it should be a stored table.
    """
    rows = df.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)],
                     F.col(label).cast("double").alias("y"))
    size = len(features)
    stats = rows.agg(F.count("y"), F.sum("y"), *[f(f"x{i}") for f in (F.avg, F.stddev_samp, F.min, F.max)
                                                 for i in range(size)]).first()
    n, positives = stats[0], stats[1]
    if not n:
        raise ValueError("no rows to fit on")
    centre, deviation, low, high = np.array([v or 0.0 for v in stats[2:]], dtype=float).reshape(4, size)
    varies = (low < high) & (deviation > 0)
    scale = np.where(varies, deviation, 1.0)
    shift = np.where(varies, centre / scale, 0.0)
    centre = np.where(varies, centre, low)

    searches = [_Search(c, shift) for c in candidates]
    one_class = positives in (0, n)
    for s, c in zip(searches, candidates):
        s.done = one_class and c.fit_intercept  # no finite intercept is best
    above, right = np.triu_indices(size + 1)
    while active := [s for s in searches if not s.done]:
        points = np.column_stack([s.basis @ s.trial for s in active])
        parts = rows.mapInArrow(_measure(points, centre, scale), "sums array<double>").toArrow()
        sums = np.sum([p.values.to_numpy() for p in parts["sums"]], axis=0).reshape(-1, len(active)) / n
        for s, column in zip(active, sums.T):
            curve = np.zeros((size + 1, size + 1))
            curve[above, right] = curve[right, above] = column[size + 2:]
            s.advance(float(column[0]), column[1:size + 2], curve)

    fits = []
    for s, c in zip(searches, candidates):
        weights = np.where(varies, s.found[:size] / scale, 0.0)
        intercept = float(s.found[size] - s.found[:size] @ shift) if c.fit_intercept else 0.0
        if one_class and c.fit_intercept:
            intercept = float("inf") if positives else float("-inf")
        fits.append(LinearFit(Vectors.dense(weights), intercept))
    return fits
