"""Chi-square selection against MLlib, and optimality of the logistic fits."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import ChiSqSelector
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import ChiSquareTest

from churnkit.operators import features, training
from churnkit.plans import feature_reports, model_reports
from tests.conftest import data


@pytest.fixture(scope="module")
def fit_small(spark):
    return feature_reports.snapshot_features(spark, data("sf0.01"))


def test_chi_square_agrees_with_mllib(spark, fit_small):
    vectors = fit_small.vectors.select("target", array_to_vector("scaled").alias("v"))
    ours = {r.slot: r for r in features.chi_square_scores(fit_small.vectors, "scaled").collect()}
    mllib = ChiSquareTest.test(vectors, "v", "target").first()
    for slot, (stat, dof, p) in enumerate(zip(mllib.statistics, mllib.degreesOfFreedom, mllib.pValues)):
        assert ours[slot].statistic == pytest.approx(stat, rel=1e-9, abs=1e-9)
        assert ours[slot].dof == dof
        assert ours[slot].p_value == pytest.approx(p, abs=1e-9)
    selector = ChiSqSelector(numTopFeatures=10, featuresCol="v", labelCol="target").fit(vectors)
    assert sorted(selector.selectedFeatures) == fit_small.selected


def _numpy_rows(table):
    rows = table.select(vector_to_array("features").alias("x"), "target").collect()
    x = np.array([r.x for r in rows], dtype=float)
    y = np.array([r.target for r in rows], dtype=float)
    return x, y


def _smooth_gradient(x, y, w, b, reg, l1, sd):
    m = x @ w + b
    p = 1.0 / (1.0 + np.exp(-m))
    g = x.T @ (p - y) / len(y) + reg * (1 - l1) * sd ** 2 * w
    return g, float(np.mean(p - y))


@pytest.mark.parametrize("candidate", [model_reports.FIRST_FIT,
                                       training.Candidate(3, 0.01, True, 1.0),
                                       training.Candidate(10, 0.1, False, 0.0)])
def test_logistic_fit_meets_optimality_conditions(spark, candidate):
    fit = feature_reports.snapshot_features(spark, data("sf0.001"))
    table = model_reports.training_vectors(fit)
    model = training.fit(table, candidate)
    x, y = _numpy_rows(table)
    sd = x.std(axis=0, ddof=1)
    w, b = model.coefficients.toArray(), model.intercept
    g, g0 = _smooth_gradient(x, y, w, b, candidate.reg_param, candidate.elastic_net_param, sd)
    bound = candidate.reg_param * candidate.elastic_net_param * sd
    for j in range(len(w)):
        if sd[j] == 0:
            assert w[j] == 0
        elif w[j] != 0:
            assert abs(g[j] + bound[j] * np.sign(w[j])) < 1e-4
        else:
            assert abs(g[j]) <= bound[j] + 1e-4
    if candidate.fit_intercept:
        assert abs(g0) < 1e-4
    else:
        assert b == 0.0


def test_ridge_fit_matches_newton_solution(spark):
    fit = feature_reports.snapshot_features(spark, data("sf0.001"))
    table = model_reports.training_vectors(fit)
    model = training.fit(table, model_reports.RIDGE_FIT)
    x, y = _numpy_rows(table)
    sd = x.std(axis=0, ddof=1)
    reg = model_reports.RIDGE_FIT.reg_param
    z = np.hstack([x, np.ones((len(y), 1))])
    theta = np.zeros(z.shape[1])
    penalty = np.append(reg * sd ** 2, 0.0)
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-(z @ theta)))
        grad = z.T @ (p - y) / len(y) + penalty * theta
        hess = (z * (p * (1 - p))[:, None]).T @ z / len(y) + np.diag(penalty)
        theta -= np.linalg.solve(hess, grad)
    assert model.coefficients.toArray() == pytest.approx(theta[:-1], rel=1e-3, abs=1e-4)
    assert model.intercept == pytest.approx(theta[-1], rel=1e-3, abs=1e-4)


def test_candidate_objective_is_the_minimised_value(spark):
    out = model_reports.candidate_coefficients(spark, data("sf0.001"))
    rows = out.collect()
    assert {r.candidate_id for r in rows} == set(range(1, 19))
    no_intercept = [r for r in rows if r.term == "intercept" and r.candidate_id in (4, 5, 6)]
    assert all(r.coefficient == 0.0 for r in no_intercept)
    # The objective never beats the zero model's objective: log(2) at w = 0, b = 0.
    assert all(r.objective <= np.log(2) + 1e-9 for r in rows)


def test_training_summary_auc_is_exact(spark):
    fit = feature_reports.snapshot_features(spark, data("sf0.001"))
    table = model_reports.training_vectors(fit)
    model = training.fit(table, model_reports.FIRST_FIT)
    scored = model_reports.margin_scored(model, table).select("margin", "target", "prediction").collect()
    pos = [r.margin for r in scored if r.target == 1]
    neg = [r.margin for r in scored if r.target == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    summary = model_reports.training_summary(spark, data("sf0.001")).first()
    assert summary.auc == pytest.approx(wins / (len(pos) * len(neg)), rel=1e-9)
    acc = np.mean([(r.margin > 0) == (r.target == 1) for r in scored])
    assert summary.accuracy == pytest.approx(acc)


@pytest.mark.parametrize("balance_first", [False, True])
def test_holdout_keeps_test_customers_out_of_training(spark, balance_first):
    folder = data("sf0.001")
    grid = training.read_grid(spark.read.parquet(f"{folder}/grid_candidates.parquet"))[:3]
    prepared = feature_reports.prepared(spark, folder, carry_id=True)
    result = model_reports.holdout_run(spark, prepared, grid, balance_first=balance_first)
    test_ids = {r.CLIENTNUM for r in result.test_scored.select("CLIENTNUM").collect()}
    train_ids = {r.CLIENTNUM for r in result.fit.usable.select("CLIENTNUM").collect()}
    assert test_ids and train_ids and not test_ids & train_ids
    assert result.candidate in grid
