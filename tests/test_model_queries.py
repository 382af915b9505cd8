"""Tuning, the best model, the staged pipeline and retraining, as the reports return them."""

from __future__ import annotations

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from churnkit.operators import scoring
from churnkit.operators.scoring import TermModel
from churnkit.plans import feature_reports, feed_reports, model_reports
from churnkit.session import work_root
from churnkit.sources.tables import newest_version, read_table
from tests.conftest import data


@pytest.fixture(scope="module")
def folder(spark):
    """The smallest tables with three of the grid's candidates."""
    out = tempfile.mkdtemp(prefix="churnkit-grid-")
    for name in ("holders", "model_terms"):
        read_table(spark, data("sf0.001"), name).write.parquet(f"{out}/{name}.parquet")
    grid = read_table(spark, data("sf0.001"), "grid_candidates").where("candidate_id IN (1, 9, 18)")
    grid.write.parquet(f"{out}/grid_candidates.parquet")
    return out


def test_best_model_is_the_first_of_the_grid_search(spark, folder):
    found = sorted(model_reports.grid_search(spark, folder).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in found] == [1, 2, 3]
    aucs = [r.validation_auc for r in found]
    assert aucs == sorted(aucs, reverse=True) and aucs[0] > 0.7
    best = model_reports.best_model(spark, folder).collect()
    assert all(r.candidate_id == found[0].candidate_id and r.validation_auc == pytest.approx(aucs[0]) for r in best)
    assert len(best) == 11
    assert not glob.glob(f"{work_root(spark)}/churnkit/training-vectors-*"), "training copies are left behind"


def test_terms_of_the_staged_model_reproduce_its_predictions(spark, folder):
    fit = feature_reports.snapshot_features(spark, folder)
    model = model_reports.fit_staged_model(fit, model_reports.RIDGE_FIT)
    terms = TermModel.from_table(model_reports.staged_model.pipeline_terms(spark, model))
    staged = model_reports.margin_scored(model, fit.usable).withColumnRenamed("margin", "staged")
    gap = staged.select(F.max(F.abs(F.col("staged") - terms.margin())), F.count("*")).first()
    assert gap[0] < 1e-9 and gap[1] > 0


def test_staged_model_fit_returns_ten_selected_slots(spark, folder):
    terms = model_reports.staged_model_fit(spark, folder)
    assert terms.where("selected AND slot IS NOT NULL").count() == 10
    scored = scoring.score(read_table(spark, folder, "holders"), TermModel.from_table(terms))
    assert scored.where("prediction = 1.0").count() > 0


def test_retraining_replaces_a_model_that_ranks_worse_and_keeps_a_better_one(spark, folder, scratch):
    terms = read_table(spark, folder, "model_terms")
    poor = tempfile.mkdtemp(prefix="churnkit-poor-")
    for name in ("holders", "grid_candidates"):
        read_table(spark, folder, name).write.parquet(f"{poor}/{name}.parquet")
    terms.withColumn("coefficient", -F.col("coefficient")).write.parquet(f"{poor}/model_terms.parquet")
    row = model_reports.retrain_and_promote(spark, poor, f"{scratch}/model").first()
    assert row.promoted and row.new_auc > row.old_auc
    held_out = read_table(spark, folder, "holders").where("CLIENTNUM % 10 < 3").count()
    assert row.held_out_rows + row.unscored_rows == held_out

    promoted = newest_version(spark, f"{scratch}/model")
    better = tempfile.mkdtemp(prefix="churnkit-better-")
    for name in ("holders", "grid_candidates"):
        read_table(spark, folder, name).write.parquet(f"{better}/{name}.parquet")
    promoted.write.parquet(f"{better}/model_terms.parquet")
    again = model_reports.retrain_and_promote(spark, better, f"{scratch}/unchanged").first()
    # The same rows and grid give the same model, which is not better than itself.
    assert again.old_auc == pytest.approx(row.new_auc) and not again.promoted
    assert newest_version(spark, f"{scratch}/unchanged") is None


def test_publishing_scores_again_leaves_one_current_version(spark, scratch):
    first = feed_reports.current_client_scores(spark, data("sf0.001"), f"{scratch}/scores").count()
    second = feed_reports.current_client_scores(spark, data("sf0.001"), f"{scratch}/scores")
    current = newest_version(spark, f"{scratch}/scores")
    assert current.count() == first == second.select("CLIENTNUM").distinct().count()
    assert current.inputFiles() == second.inputFiles()
