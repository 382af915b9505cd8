"""Calibration, resampling, entropy cuts, period profiles, lasting flags and matched pairs against plain versions."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from math import isclose, log2

import numpy as np
import pyarrow.parquet as pq
import pytest

from churnkit.operators.calibration import apply_steps, isotonic_steps
from churnkit.operators.entropy_binning import entropy_bins
from churnkit.operators.period_profiles import add_new_days, period_profiles
from churnkit.operators.resampling import METRICS, metric_intervals
from churnkit.plans import feature_reports, feed_reports, monitoring, snapshot_reports, stream_reports
from tests.conftest import data


def least_squares_rates(scores: list, labels: list) -> dict:
    """The non-falling rates closest to the labels, by the max-min formula over all ranges of levels."""
    levels = sorted(set(scores))
    mean = lambda i, j: np.mean([y for x, y in zip(scores, labels) if levels[i] <= x <= levels[j]])
    n = len(levels)
    return {levels[k]: max(min(mean(i, j) for j in range(k, n)) for i in range(k + 1)) for k in range(n)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rates_are_the_closest_that_never_fall(spark, seed):
    pick = np.random.default_rng(seed)
    scores = [float(x) for x in pick.integers(0, 25, 120)]
    labels = [int(pick.random() < x / 30) for x in scores]
    made = [*zip(scores, labels), (None, 1), (float("nan"), 0)]
    steps = isotonic_steps(spark.createDataFrame(made, "score double, label int"), "score", "label")
    want = least_squares_rates(scores, labels)
    asked = spark.createDataFrame([(x,) for x in [-3.0, *want, 24.5, 99.0, None, *scores[:9]]], "score double")
    for limit in (0, 1000):  # joined, and sent to the tasks
        got = [tuple(r) for r in apply_steps(asked, steps, "score", "rate", limit).collect()]
        assert len(got) == asked.count()
        for score, rate in got:
            below = [x for x in want if score is not None and x <= score]
            assert rate is None if score is None else isclose(rate, want[max(below, default=min(want))])


def test_nothing_learned_gives_no_rates(spark):
    steps = isotonic_steps(spark.createDataFrame([], "score double, label int"), "score", "label")
    assert apply_steps(spark.createDataFrame([(1.0,)], "score double"), steps, "score", "rate").first().rate is None


def test_metric_intervals_equal_drawing_customers(spark):
    pick = np.random.default_rng(5)
    rows = [(int(i), int(y), float(m), float(m > 0)) for i in range(150)
            for y, m in [(i % 4 == 0, pick.normal(0.8 * (i % 4 == 0), 1))] * (1 + i % 3)]
    scored = spark.createDataFrame(rows, "id int, target int, margin double, prediction double")
    got = {r.metric: r for r in metric_intervals(scored, "id").collect()}
    ids, y, m, p = (np.array(c) for c in zip(*rows))
    found = []
    for _ in range(3000):
        w = np.bincount(pick.integers(0, 150, 150), minlength=150)[ids]
        tp, fp, fn = (w[(y == a) & (p == b)].sum() for a, b in ((1, 1), (0, 1), (1, 0)))
        pos, neg = y == 1, y == 0
        won = (m[pos][:, None] > m[neg]) + 0.5 * (m[pos][:, None] == m[neg])
        found.append([(w * (y == p)).sum() / w.sum(), tp / (tp + fp), tp / (tp + fn), w[pos] @ won @ w[neg] / w[pos].sum() / w[neg].sum()])
    for metric, draws in zip(METRICS, np.transpose(found)):
        error = draws.std()
        assert abs(got[metric].std_error / error - 1) < 0.12
        assert all(abs(a - b) < 0.3 * error for a, b in zip((got[metric].low, got[metric].high), np.percentile(draws, [2.5, 97.5])))


def test_metric_intervals_keep_exact_values_and_nulls(spark):
    got = {r.metric: r for r in monitoring.model_metric_intervals(spark, data("odd")).collect()}
    exact = feed_reports.classification_metrics(spark, data("odd")).first()
    assert (got["accuracy"].value, got["precision"].value, got["recall"].value) == tuple(exact)
    assert isclose(got["roc_auc"].value, feed_reports.roc_auc(spark, data("odd")).first().auc)
    assert all(r.low < r.value < r.high for r in got.values())
    none = spark.createDataFrame([], "id int, target int, margin double, prediction double")
    assert all(tuple(r[1:]) == (None,) * 4 for r in metric_intervals(none, "id").collect())


def plain_bins(rows: list) -> list[tuple]:
    """Entropy cuts of (value, target) rows, one range after the other."""
    def entropy(part):
        share = sum(y for _, y in part) / len(part)
        return -sum(s * log2(s) for s in (share, 1 - share) if s)

    def cut(part):
        n, h, k = len(part), entropy(part), len({y for _, y in part})
        best = None
        for c in sorted({x for x, _ in part})[:-1]:
            one, two = [r for r in part if r[0] <= c], [r for r in part if r[0] > c]
            gain = round(h - (len(one) * entropy(one) + len(two) * entropy(two)) / n, 12)
            if best is None or gain > best[0]:
                best = gain, c, one, two
        if best:
            gain, c, one, two = best
            k1, k2 = len({y for _, y in one}), len({y for _, y in two})
            if gain > (log2(n - 1) + log2(3 ** k - 2) - k * h + k1 * entropy(one) + k2 * entropy(two)) / n:
                return [*cut(one), c, *cut(two)]
        return []

    known = [r for r in rows if r[0] is not None and r[0] == r[0]]
    edges = [None, *(cut(known) if known else []), None]
    inside = lambda x, a, b: (a is None or x > a) and (b is None or x <= b)
    bins = [(i + 1, a, b, [y for x, y in known if inside(x, a, b)]) for i, (a, b) in enumerate(zip(edges, edges[1:])) if known]
    missing = [y for x, y in rows if x is None or x != x]
    return [(i, a, b, len(y), sum(y)) for i, a, b, y in ([(0, None, None, missing)] if missing else []) + bins]


def test_entropy_bins_equal_cutting_one_range_after_the_other(spark):
    pick = np.random.default_rng(3)
    a = [float(x) for x in pick.integers(0, 60, 700)]
    target = [int(pick.random() < (0.9 if 20 < x < 30 or x > 50 else 0.1)) for x in a]
    b = [None if i % 50 == 0 else float("nan") if i % 50 == 1 else float(pick.random()) for i in range(700)]
    c = [float(y) for y in target]
    df = spark.createDataFrame(list(zip(a, b, c, [None] * 700, target)), "a double, b double, c double, d double, target int")
    got = sorted(tuple(r) for r in entropy_bins(df, ["a", "b", "c", "d"]).collect())
    want = [(name, *r) for name, column in zip("abcd", (a, b, c, [None] * 700)) for r in plain_bins(list(zip(column, target)))]
    assert len(want) > 8 and got == want
    assert entropy_bins(df.limit(0), ["a", "b"]).count() == 0


def test_entropy_bins_of_the_snapshot(spark):
    rows = snapshot_reports.prepared(spark, data("sf0.001")).toPandas()
    got = feature_reports.entropy_bins(spark, data("sf0.001")).toPandas()
    for name in ("Total_Trans_Amt", "Total_Trans_Ct", "Credit_Limit"):
        own = got[got.column_name == name].sort_values("bin")
        want = plain_bins([(None if x != x else float(x), int(y)) for x, y in zip(rows[name], rows.target)])
        assert list(zip(own.bin, own.rows, own.churned)) == [(r[0], r[3], r[4]) for r in want]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_period_profiles_come_from_stored_days(spark, scratch, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        feed = feed_reports.requests(spark, data("odd"))
        columns = ["Customer_Age", "Avg_Open_To_Buy"]
        add_new_days(feed, scratch, columns, before="2026-03-11")
        read = feed.where("received_at < '2026-03-01'").select("request_id").limit(1).count()
        days = add_new_days(feed, scratch, columns)
        assert read and days.count() == days.select("day", "column_name").distinct().count()
        got = {(r.period, str(r.first_day), r.column_name): r for r in period_profiles(days).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = pq.read_table(f"{data('odd')}/score_requests.parquet").to_pandas().drop_duplicates("request_id")
    day = rows.received_at.dt.tz_localize(None).dt.normalize()
    firsts = {"day": day, "week": day.dt.to_period("W").dt.start_time, "month": day.dt.to_period("M").dt.start_time}
    seen = 0
    for period, first in firsts.items():
        for start, own in rows.groupby(first):
            for name in columns:
                r, values = got[period, str(start.date()), name], np.sort(own[name].dropna().to_numpy(float))
                assert (r.requests, r.filled) == (len(own), len(values))
                assert abs(r.customers - own.CLIENTNUM.nunique()) <= 0.05 * own.CLIENTNUM.nunique()
                if len(values):
                    assert isclose(r["mean"], values.mean()) and (r["min"], r["max"]) == (values[0], values[-1])
                    for p, q in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
                        low, high = np.searchsorted(values, q, "left") + 1, np.searchsorted(values, q, "right")
                        slack = max(1, 0.01 * len(values))
                        assert q in values and low - slack <= p * len(values) <= high + slack
                seen += 1
    assert seen == len(got)


def plain_alerts(rows: list) -> set:
    """Runs of flags of at least seven days, one customer after the other."""
    latest, out, by_id = max(r[1] for r in rows), set(), {}
    for owner, at, received, request, prediction in set(rows):
        if prediction is not None:
            by_id.setdefault(owner, []).append((at, received, request, prediction))
    for owner, own in by_id.items():
        since = None
        for at, _, _, prediction in [*sorted(own), (latest, None, None, None)]:
            if prediction == 1.0:
                since = since or at
            elif since:
                if at - since >= timedelta(days=7):
                    out.add((owner, since, since + timedelta(days=7), None if prediction is None else at))
                since = None
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lasting_flags_survive_restarts_and_late_files(spark, scratch, scale):
    feed = pq.read_table(f"{data(scale)}/score_requests.parquet")
    os.makedirs(f"{scratch}/score_requests.parquet")
    os.symlink(f"{data(scale)}/model_terms.parquet", f"{scratch}/model_terms.parquet")
    thirds = [feed.slice(i * feed.num_rows // 3, feed.num_rows // 3 + 3) for i in (2, 0, 1)]
    for number, part in enumerate(thirds):  # the newest requests land first, and some arrive twice
        pq.write_table(part, f"{scratch}/score_requests.parquet/part-{number}.parquet")
        alerts = stream_reports.stream_lasting_flag_alerts(spark, scratch, f"{scratch}/run", files_per_trigger=1)
        got = {tuple(r) for r in alerts.collect()}
        model = feed_reports.saved_model(spark, data(scale))
        landed = spark.read.parquet(f"{scratch}/score_requests.parquet")
        scored = feed_reports.scoring.score(landed, model, keep_unscorable=True)
        assert got == plain_alerts([tuple(r) for r in scored.select("CLIENTNUM", "snapshot_at", "received_at", "request_id", "prediction").collect()])
        assert alerts.count() == len(got) and all(isinstance(r[1], datetime) for r in got)
