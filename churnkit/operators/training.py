"""Elastic-net logistic regression and its tuning grid.

The classifier is MLlib's ``LogisticRegression`` with standardization, whose
objective is

    mean log loss + reg * (l1 * sum|s_j w_j| + (1 - l1) / 2 * sum (s_j w_j)^2),

s_j the sample standard deviation of feature j, intercept unpenalised.  A single
fit is a sequence of distributed gradient aggregations; the candidates of a grid
are fitted together by ``churnkit.operators.shared_fits``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators.shared_fits import LinearFit


@dataclass(frozen=True)
class Candidate:
    candidate_id: int
    reg_param: float
    fit_intercept: bool
    elastic_net_param: float
    max_iter: int = 1000


def read_grid(grid: DataFrame) -> list[Candidate]:
    """Grid rows (a handful) to candidates, ordered by id."""
    return [Candidate(int(r["candidate_id"]), float(r["reg_param"]), bool(r["fit_intercept"]),
                      float(r["elastic_net_param"]), int(r["max_iter"]))
            for r in grid.orderBy("candidate_id").collect()]


def with_vector(df: DataFrame, exprs: list[Column], out: str = "features") -> DataFrame:
    """Add an MLlib vector column built from double expressions (JVM-side)."""
    return df.withColumn(out, array_to_vector(F.array(*exprs)))


def estimator(c: Candidate, features: str = "features", label: str = "target",
              tol: float = 1e-8) -> LogisticRegression:
    return LogisticRegression(featuresCol=features, labelCol=label, regParam=c.reg_param,
                              elasticNetParam=c.elastic_net_param, fitIntercept=c.fit_intercept,
                              maxIter=c.max_iter, tol=tol, standardization=True, family="binomial")


def fit(df: DataFrame, c: Candidate, features: str = "features", label: str = "target") -> LogisticRegressionModel:
    return estimator(c, features, label).fit(df)


def coefficient_rows(model: LogisticRegressionModel | LinearFit, terms: list[str], slots: list[int]) -> list[tuple]:
    rows = [(t, s, float(w)) for t, s, w in zip(terms, slots, model.coefficients.toArray())]
    rows.append(("intercept", None, float(model.intercept)))
    return rows


def coefficient_table(spark: SparkSession, model: LogisticRegressionModel, terms: list[str],
                      slots: list[int]) -> DataFrame:
    return spark.createDataFrame(coefficient_rows(model, terms, slots),
                                 "term string, slot int, coefficient double")


def softplus(t: Column) -> Column:
    """log(1 + exp(t)) without overflow."""
    return F.greatest(t, F.lit(0.0)) + F.log1p(F.exp(-F.abs(t)))


def linear(exprs: list[Column], weights, intercept: float) -> Column:
    total = F.lit(float(intercept))
    for x, w in zip(exprs, weights):
        total = total + F.lit(float(w)) * x
    return total


def objectives(df: DataFrame, exprs: list[Column], label: str,
               fits: list[tuple[Candidate, LinearFit]]) -> list[float]:
    """The minimised objective of every fit, from one aggregation over ``df``."""
    y = F.col(label).cast("double")
    sign = F.lit(2.0) * y - F.lit(1.0)
    aggs = [F.stddev_samp(x).alias(f"_s{j}") for j, x in enumerate(exprs)]
    for i, (_, m) in enumerate(fits):
        z = linear(exprs, m.coefficients.toArray(), m.intercept)
        aggs.append(F.avg(softplus(-sign * z)).alias(f"_l{i}"))
    row = df.agg(*aggs).first()
    sds = [float(row[f"_s{j}"] or 0.0) for j in range(len(exprs))]
    out = []
    for i, (c, m) in enumerate(fits):
        w = m.coefficients.toArray()
        l1 = float(sum(abs(s * wj) for s, wj in zip(sds, w)))
        l2 = float(sum((s * wj) ** 2 for s, wj in zip(sds, w)))
        penalty = c.reg_param * (c.elastic_net_param * l1 + (1 - c.elastic_net_param) / 2 * l2)
        out.append(float(row[f"_l{i}"]) + float(penalty))
    return out
