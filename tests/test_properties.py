"""Properties over generated small tables (nulls and repeated rows included)."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from churnkit.operators import evaluation, sampling

ROWS = st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.sampled_from(["a", "b", "c"])),
                          st.integers(0, 1)), min_size=2, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ROWS)
def test_oversampling_keeps_distinct_rows_and_multiplies_positives(spark, rows):
    n0 = sum(1 for r in rows if r[2] == 0)
    n1 = len(rows) - n0
    if n0 == 0 or n1 == 0:
        return
    df = spark.createDataFrame(rows, "id int, g string, target int")
    out = [tuple(r) for r in sampling.oversample(df).collect()]
    k = max(1, n0 // n1)
    assert set(out) == set(rows)
    want = Counter({r: c * (k if r[2] == 1 else 1) for r, c in Counter(rows).items()})
    assert Counter(out) == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 1), st.sampled_from([0.0, 1.0]),
                               st.floats(-5, 5, allow_nan=False)), min_size=1, max_size=40))
def test_confusion_cells_sum_to_rows_and_auc_is_a_probability(spark, rows):
    df = spark.createDataFrame(rows, "target int, prediction double, margin double")
    conf = evaluation.confusion_matrix(df).first()
    assert conf.tp + conf.fp + conf.fn + conf.tn == len(rows)
    auc = evaluation.area_under_roc(df)
    pos = [m for t, _, m in rows if t == 1]
    neg = [m for t, _, m in rows if t == 0]
    if not pos or not neg:
        assert auc is None
    else:
        wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
        assert abs(auc - wins / (len(pos) * len(neg))) < 1e-9
