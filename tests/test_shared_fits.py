"""Grid candidates fitted together, against fits one by one."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from churnkit.operators import features, training
from churnkit.operators.shared_fits import fit_many
from churnkit.operators.training import Candidate

GRID = [Candidate(i, reg, intercept, l1) for i, (reg, intercept, l1) in enumerate(
    [(0.01, True, 0.0), (0.01, True, 1.0), (0.01, False, 0.5), (0.1, False, 0.0), (0.5, True, 0.5)])]


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: two related inputs, one constant, one far from zero."""
    drawn = spark.range(0, 3000, 1, 4).select("id", *[F.rand(seed).alias(n) for seed, n in enumerate("abc")])
    table = drawn.select("id", "a", (F.col("a") + F.col("b") / 4).alias("b"), F.lit(0.5).alias("flat"),
                         (F.col("c") + 20).alias("far"), (F.col("a") + F.col("c") > 1.2).cast("int").alias("target"))
    return spark.createDataFrame(table.collect(), table.schema)


def test_shared_fits_are_as_good_as_single_ones(spark, rows):
    names = ["a", "b", "flat", "far"]
    before = spark.sparkContext.statusTracker().getJobIdsForGroup(None)
    shared = fit_many(rows, names, GRID)
    jobs = len(set(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - set(before))
    assert jobs <= 15, "the passes grow with the number of candidates"
    single = [training.fit(rows.withColumn("features", array_to_vector(F.array(*names))), c) for c in GRID]
    inputs = [F.col(n) for n in names]
    ours = training.objectives(rows, inputs, "target", list(zip(GRID, shared)))
    theirs = training.objectives(rows, inputs, "target", list(zip(GRID, single)))
    for c, a, b, m, n in zip(GRID, ours, theirs, shared, single):
        assert a <= b + 1e-9
        assert m.coefficients[2] == 0.0 and (c.fit_intercept or m.intercept == 0.0)
        assert m.coefficients.toArray() == pytest.approx(n.coefficients.toArray(), abs=2e-3)


def test_one_class_leaves_only_an_infinite_intercept(rows):
    fit = fit_many(rows.where("target = 1"), ["a", "far"], GRID[:1])[0]
    assert list(fit.coefficients) == [0.0, 0.0] and fit.intercept == float("inf")


def test_chi_square_counts_zeros_that_are_never_grouped(spark):
    table = spark.createDataFrame([([0.0, 0.0], 1), ([1.0, 0.0], 0), ([0.0, 0.0], 1), ([0.5, 0.0], 1)],
                                  "scaled array<double>, target int")
    found = {r.slot: r for r in features.chi_square_scores(table, "scaled").collect()}
    assert found[0].statistic == pytest.approx(4.0) and found[0].dof == 2
    assert found[1].statistic == 0.0 and found[1].dof == 0
