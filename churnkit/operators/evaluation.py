"""Model evaluation: confusion counts, ratios and ROC AUC.

Counts come from one aggregation; ratios use ``try_divide`` so an empty
denominator yields null instead of an error.  ROC AUC uses MLlib's binary
evaluator, which sorts scores across the cluster (range partitioning plus
per-partition totals), exactly with ``num_bins=0`` or on a bounded number of
score bins otherwise.
"""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def confusion_matrix(scored: DataFrame, label: str = "target", prediction: str = "prediction") -> DataFrame:
    """One row: tp, fp, fn, tn."""
    y, p = F.col(label), F.col(prediction)
    return scored.agg(
        F.count_if((y == 1) & (p == 1.0)).alias("tp"),
        F.count_if((y == 0) & (p == 1.0)).alias("fp"),
        F.count_if((y == 1) & (p == 0.0)).alias("fn"),
        F.count_if((y == 0) & (p == 0.0)).alias("tn"))


def metric_columns() -> list:
    """accuracy, precision and recall from tp/fp/fn/tn columns; null where a denominator is 0."""
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    return [F.try_divide(tp + tn, tp + fp + fn + tn).alias("accuracy"),
            F.try_divide(tp, tp + fp).alias("precision"),
            F.try_divide(tp, tp + fn).alias("recall")]


def classification_metrics(confusion: DataFrame) -> DataFrame:
    """One row of accuracy, precision and recall from a confusion row."""
    return confusion.select(*metric_columns())


def class_totals(scored: DataFrame, label: str = "target") -> tuple[int, int]:
    row = scored.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    return int(row["p"]), int(row["n"])


def binned_area_under_roc(scored: DataFrame, score_col: str, label: str, num_bins: int) -> float:
    """ROC AUC with scores in about ``num_bins`` bins of equal size; scores of one bin count as ties.

    The edges are approximate quantiles, so nothing is sorted, and one count per bin reaches the driver.
    """
    data = scored.select(F.col(score_col).cast("double").alias("_score"), F.col(label).alias("_label"))
    shares = [i / num_bins for i in range(1, num_bins)]
    edges = data.agg(F.percentile_approx("_score", shares, 10 * num_bins)).first()[0]
    bins = Bucketizer(splits=[-math.inf, *sorted(set(edges)), math.inf], inputCol="_score", outputCol="_bin")
    counts = (bins.transform(data).groupBy("_bin").agg(F.count_if(F.col("_label") == 1), F.count_if(F.col("_label") == 0))
              .collect())
    below, pairs = 0, 0.0
    for _, positives, negatives in sorted(counts):
        pairs += positives * (below + negatives / 2)
        below += negatives
    return pairs / (sum(c[1] for c in counts) * below)


def area_under_roc(scored: DataFrame, score_col: str = "margin", label: str = "target",
                   num_bins: int = 0, class_counts: tuple[int, int] | None = None) -> float | None:
    """ROC AUC of ``score_col`` against the 0/1 label (ties count half); None with one class.

    ``num_bins=0`` is exact; a positive value counts scores in about that many bins.  Pass ``class_counts`` (positives, negatives) when known
    to skip counting them again.
    """
    positives, negatives = class_counts if class_counts is not None else class_totals(scored, label)
    if positives == 0 or negatives == 0:
        return None
    if num_bins:
        return binned_area_under_roc(scored, score_col, label, num_bins)
    data = scored.select(F.col(score_col).cast("double").alias("_score"), F.col(label).cast("double").alias("_label"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="_score", labelCol="_label",
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(data))


def auc_report(spark: SparkSession, scored: DataFrame, score_col: str = "margin", label: str = "target",
               num_bins: int = 0) -> DataFrame:
    """One row: auc, positives, negatives."""
    positives, negatives = class_totals(scored, label)
    auc = area_under_roc(scored, score_col, label, num_bins, (positives, negatives))
    return spark.createDataFrame([(auc, positives, negatives)], "auc double, positives bigint, negatives bigint")


def accuracy_and_auc(spark: SparkSession, scored: DataFrame, label: str = "target") -> DataFrame:
    """Accuracy of ``prediction`` and exact AUC of ``margin`` on the same rows."""
    acc = scored.agg(F.avg((F.col("prediction") == F.col(label).cast("double")).cast("double"))).first()[0]
    auc = area_under_roc(scored, "margin", label, 0)
    return spark.createDataFrame([(acc, auc)], "accuracy double, auc double")
