"""How far a model's metrics could be off by chance, measured by drawing the customers again.

A resample draws customers with replacement and takes all rows of each.  Drawing every
customer a Poisson-distributed number of times comes to the same for ratios, needs no second
look at the data, and customers that score alike can be drawn together: ``m`` of them are
drawn Poisson(m) times in all.  So the rows are read once, customers are counted by what
their rows look like, and the tasks draw all resamples from these counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.operators import evaluation

RESAMPLES = 1000
SCORE_BINS = 100
METRICS = ["accuracy", "precision", "recall", "roc_auc"]
_DRAWN = "cell int, drawn array<double>"
_RESULT = "metric string, value double, std_error double, low double, high double"


def _owner_kinds(scored: DataFrame, owner: str, score: str, label: str) -> DataFrame:
    """(kind, owners, seed): how many owners have the same rows by score bin, label and prediction.

    ``kind`` lists (cell, rows) with cell = 4 * bin + 2 * label + prediction; it has at most four
    entries a bin, however many rows an owner has.
    """
    edges = scored.agg(F.percentile_approx(score, [i / SCORE_BINS for i in range(1, SCORE_BINS)], 10 * SCORE_BINS)).first()[0] or []
    splits = [-float("inf"), *sorted(set(edges or [0.0])), float("inf")]
    binned = Bucketizer(splits=splits, inputCol=score, outputCol="_bin").transform(scored)
    cell = (4 * F.col("_bin") + 2 * F.col(label) + F.col("prediction")).cast("int")
    per_cell = binned.groupBy(owner, cell.alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    kinds = per_cell.groupBy(owner).agg(F.array_sort(F.collect_list(F.struct("cell", "n"))).alias("kind"))
    return kinds.groupBy("kind").agg(F.count(F.lit(1)).alias("owners")).withColumn("seed", F.xxhash64("kind"))


def _draw(resamples: int):
    def draw(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                times = np.random.Generator(np.random.Philox(key=row["seed"] % 2 ** 64)).poisson(row["owners"], resamples)
                for part in row["kind"]:
                    totals[part["cell"]] = totals.get(part["cell"], 0) + part["n"] * times
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([t.astype(float) for t in totals.values()])],
                                             names=["cell", "drawn"])

    return draw


def _sum_cell(drawn: pa.Table) -> pa.Table:
    total = np.sum([np.asarray(x) for x in drawn["drawn"].to_pylist()], axis=0)
    return pa.table({"cell": drawn["cell"][:1], "drawn": pa.array([total])})


def _metrics(cells: np.ndarray) -> np.ndarray:
    """Accuracy, precision, recall and binned AUC (rows) of each resample (columns) from its rows per cell."""
    by = cells.reshape(-1, 2, 2, cells.shape[1])
    (tn, fp), (fn, tp) = by.sum(axis=0)
    negatives, positives = by[:, 0].sum(axis=1), by[:, 1].sum(axis=1)
    won = (positives * (np.cumsum(negatives, axis=0) - negatives / 2)).sum(axis=0)
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.array([(tp + tn) / (tp + tn + fp + fn), tp / (tp + fp), tp / (tp + fn), won / ((tp + fn) * (tn + fp))])


def metric_intervals(scored: DataFrame, owner: str, score: str = "margin", label: str = "target",
                     resamples: int = RESAMPLES) -> DataFrame:
    """Accuracy, precision, recall and ROC AUC with standard error and 95% interval over resampled owners.

    ``value`` is exact.  The AUC of the resamples counts scores in ``SCORE_BINS`` bins and is moved
    by what that changes on the whole data.  A metric that is not defined has nulls.  The same rows
    always give the same draws.
    """
    drawn = (_owner_kinds(scored, owner, score, label).mapInArrow(_draw(resamples), _DRAWN)
             .groupBy("cell").applyInArrow(_sum_cell, _DRAWN))
    cells = np.zeros((4 * (SCORE_BINS + 1), resamples))
    for cell, times in drawn.collect():  # at most four cells a bin
        cells[cell] = times
    exact = evaluation.classification_metrics(evaluation.confusion_matrix(scored, label)).first()
    values = [*exact, evaluation.area_under_roc(scored, score, label)]
    rows = []
    for metric, value, found in zip(METRICS, values, _metrics(cells)):
        found = found[np.isfinite(found)]
        if value is None or not len(found):
            rows.append((metric, value, None, None, None))
            continue
        moved = value - found.mean() if metric == "roc_auc" else 0.0
        low, high = np.percentile(found + moved, [2.5, 97.5])
        rows.append((metric, float(value), float(found.std()), float(low), float(high)))
    return scored.sparkSession.createDataFrame(rows, _RESULT)
