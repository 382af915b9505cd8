"""Calibration bands and drift of the saved model's inputs."""

from __future__ import annotations

from churnkit.plans import feed_reports, monitoring
from tests.conftest import data


def test_calibration_bands_cover_every_scored_row(spark):
    folder = data("sf0.001")
    bands = monitoring.score_calibration(spark, folder).collect()
    assert all(0 <= b.band <= 9 for b in bands)
    assert sum(b.rows for b in bands) == feed_reports.holder_scores(spark, folder).count()
    for b in bands:
        assert b.band / 10 <= b.mean_probability <= (b.band + 1) / 10


def test_drift_is_non_negative_per_input_and_month(spark):
    folder = data("sf0.001")
    rows = monitoring.feature_drift(spark, folder).collect()
    model = feed_reports.saved_model(spark, folder)
    assert {r.column_name for r in rows} == set(model.feature_columns)
    assert all(r.psi >= 0 for r in rows)
    months = {r.month for r in rows}
    for c in model.feature_columns:
        assert {r.month for r in rows if r.column_name == c} == months
