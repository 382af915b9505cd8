"""Approximate reports stay within their stated error of the exact ones."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from churnkit.plans import feed_reports, snapshot_reports
from tests.conftest import data


def test_approx_distinct_within_five_percent(spark):
    folder = data("sf0.01")
    exact = {r.column_name: r for r in snapshot_reports.distinct_values_per_column(spark, folder).collect()}
    for r in snapshot_reports.approx_distinct_values(spark, folder).collect():
        e = exact[r.column_name]
        assert r.rows == e.rows
        if e.distinct_values <= 1:
            assert r.distinct_values == e.distinct_values
        else:
            assert abs(r.distinct_values - e.distinct_values) <= 0.05 * e.distinct_values


def test_approx_quartiles_within_one_percent_of_rank(spark):
    folder = data("sf0.01")
    holders = spark.read.parquet(f"{folder}/holders.parquet")
    exact = {r.column_name: r for r in snapshot_reports.numeric_summary_exact(spark, folder).collect()}
    for r in snapshot_reports.numeric_summary_approx(spark, folder).collect():
        e = exact[r.column_name]
        assert (r["count"], r["min"], r["max"]) == (e["count"], e["min"], e["max"])
        assert math.isclose(r.mean, e.mean, rel_tol=1e-9) and math.isclose(r.stddev, e.stddev, rel_tol=1e-9)
        values = sorted(x[0] for x in holders.select(F.col(r.column_name).cast("double"))
                        .dropna().collect())
        n = len(values)
        for p in (25, 50, 75):
            got = r[f"p{p}"]
            target = math.ceil(p * n / 100)
            lo = sum(1 for v in values if v < got) + 1
            hi = sum(1 for v in values if v <= got)
            assert got in values
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_binned_auc_within_a_hundredth(spark):
    folder = data("sf0.01")
    exact = feed_reports.roc_auc(spark, folder).first()
    binned = feed_reports.roc_auc_binned(spark, folder).first()
    assert (binned.positives, binned.negatives) == (exact.positives, exact.negatives)
    assert abs(binned.auc - exact.auc) <= 0.01


def test_split_share_and_sides(spark):
    out = snapshot_reports.train_test_split(spark, data("sf0.01")).collect()
    n = len(out)
    share = sum(1 for r in out if r.side == "train") / n
    assert abs(share - 0.7) <= max(0.01, 3 * math.sqrt(0.21 / n))
    assert len({r.CLIENTNUM for r in out}) == n
