"""Hand-sized inputs with awkward rows (nulls, ties, constants, one class)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from churnkit.config import ChurnColumns
from churnkit.operators import correlation, evaluation, features, prepare, profiling, sampling, scoring


def test_binary_label_is_exact_text(spark):
    df = spark.createDataFrame([("Existing Customer",), ("existing customer",), ("Existing Customer ",),
                                ("other",), (None,)], "Attrition_Flag string")
    got = [r.target for r in prepare.binary_label(df).collect()]
    assert got == [0, 1, 1, 1, 1]


def test_drop_columns_by_position_and_name(spark):
    df = spark.createDataFrame([(1, "a", 2.0, 3.0)], "id int, x string, s1 double, s2 double")
    assert prepare.drop_columns(df, ["id", "missing"], 2).columns == ["x"]
    assert prepare.drop_columns(df, [], 0).columns == df.columns


def test_column_roles_by_type(spark):
    df = spark.createDataFrame([], "Attrition_Flag string, a int, b string, c boolean, d date, e double")
    roles = {r.column_name: r.role for r in prepare.column_roles(spark, df).collect()}
    assert roles == {"Attrition_Flag": "outcome", "a": "numeric", "b": "categorical", "c": "other",
                     "d": "other", "e": "numeric"}


def test_oversample_repeats_positives_k_times(spark):
    rows = [(i, 0) for i in range(7)] + [(100, 1), (100, 1)]  # a repeated positive row stays repeated
    df = spark.createDataFrame(rows, "id int, target int")
    out = sampling.oversample(df)
    counts = {r.target: r["count"] for r in profiling.value_counts(out, "target").collect()}
    assert counts == {0: 7, 1: 6}


def test_oversample_keeps_a_majority_minority(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 1), (5, 1)], "id int, target int")
    assert sampling.oversample(df).count() == 5


def test_oversample_needs_both_classes(spark):
    df = spark.createDataFrame([(1, 0), (2, 0)], "id int, target int")
    with pytest.raises(sampling.ClassBalanceError):
        sampling.oversample(df)


def test_imbalance_ratio_null_without_positives(spark):
    df = spark.createDataFrame([(0,), (0,)], "target int")
    row = profiling.imbalance_ratio(df).first()
    assert (row.n0, row.n1, row.k) == (2, 0, None)


def test_correlation_reads_null_as_zero_and_constant_as_null(spark):
    df = spark.createDataFrame([(1, 2, 5), (2, None, 5), (3, 5, 5), (4, 9, 5)], "a int, b int, c int")
    r = {(x.col_a, x.col_b): x.r for x in correlation.pairwise_correlation(df, ["a", "b", "c"]).collect()}
    assert r[("a", "b")] == pytest.approx(0.857195, abs=1e-6)
    assert r[("a", "c")] is None and r[("b", "c")] is None


def test_pruning_is_signed_and_not_greedy(spark):
    a = [1, 1, -1, -1]
    rows = list(zip(a, [2, 0, 0, -2], [1, -1, 1, -1], [-x for x in a]))
    df = spark.createDataFrame(rows, "a int, b int, c int, d int")
    pairs = correlation.pairwise_correlation(df, ["a", "b", "c", "d"])
    assert correlation.pruned_columns(["a", "b", "c", "d"], pairs) == ["a", "d"]
    assert correlation.pruned_columns(["a", "b", "c", "d"], pairs, absolute=True) == ["a"]


def test_string_index_orders_by_count_then_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "x string")
    idx = {r["value"]: r["index"] for r in features.string_index(df, ["x"]).collect()}
    assert idx == {"c": 0, "a": 1, "b": 2}


def test_usable_rows_skip_null_and_nan(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "a"), (None, "a"), (2.0, None)], "x double, g string")
    assert features.usable_rows(df, ["x"], ["g"]).count() == 1


def test_minmax_scaling_and_constant_slot(spark):
    df = spark.createDataFrame([(float(i), 1.0) for i in range(1, 5)], "a double, c double")
    layout = features.fit_layout(df, ["a", "c"], [])
    out = spark.createDataFrame([(7.0, 3.0)], "a double, c double").select(F.array(*layout.scaled_exprs())).first()[0]
    assert out == [2.0, 0.5]


def test_single_value_category_gets_no_slot(spark):
    df = spark.createDataFrame([(1.0, "only", "x"), (2.0, "only", "y")], "a double, g string, h string")
    layout = features.fit_layout(df, ["a"], ["g", "h"])
    assert [s.term for s in layout.slots] == ["a", "h=x"]
    assert layout.categorical == ["h"]


def test_chi_square_matches_hand_computation(spark):
    rows = [(0, [0.0, 0.0, 7.0, 1.0]), (0, [0.0, 1.0, 7.0, 2.0]), (1, [1.0, 0.0, 7.0, 3.0]), (1, [1.0, 1.0, 7.0, 4.0])]
    df = spark.createDataFrame(rows, "target int, v array<double>")
    got = {r.slot: r for r in features.chi_square_scores(df, "v", "target", k=10).collect()}
    assert [got[s].statistic for s in range(4)] == pytest.approx([4.0, 0.0, 0.0, 4.0])
    assert [got[s].dof for s in range(4)] == [1, 1, 0, 3]
    assert [got[s].p_value for s in range(4)] == pytest.approx([0.045500, 1.0, 1.0, 0.261464], abs=1e-6)
    assert all(got[s].selected for s in range(4))  # k above the width keeps every slot


def test_chi_square_keeps_k_smallest_p_values_ties_to_lower_slot(spark):
    rows = [(0, [0.0, 0.0, 0.0]), (0, [0.0, 0.0, 0.0]), (1, [1.0, 1.0, 1.0]), (1, [1.0, 1.0, 1.0])]
    df = spark.createDataFrame(rows, "target int, v array<double>")
    assert features.selected_slot_ids(features.chi_square_scores(df, "v", "target", k=2)) == [0, 1]


def _model_table(spark, coefficient):
    rows = [(1, "numeric", "x", None, None, 0, 0.0, 2.0, True, coefficient),
            (2, "category", "g", "a", 0, 1, 0.0, 1.0, False, None),
            (3, "category", "g", None, 1, None, None, None, False, None),
            (4, "category", "g", "b", 2, None, None, None, False, None),
            (5, "intercept", None, None, None, None, None, None, True, -1.0)]
    schema = ("term_id int, term_kind string, column_name string, category_value string, category_index int, "
              "slot int, min_value double, max_value double, selected boolean, coefficient double")
    return scoring.TermModel.from_table(spark.createDataFrame(rows, schema))


def test_scoring_margin_zero_predicts_zero_and_flags_problems(spark):
    model = _model_table(spark, 2.0)  # x = 1 gives margin -1 + 2 * 0.5 = 0
    df = spark.createDataFrame([(1, 1.0, "a"), (2, float("nan"), "a"), (3, None, "b"), (4, 1.0, "A"), (5, 1.0, None)],
                               "id int, x double, g string")
    scored = {r.id: r for r in scoring.score(df, model).collect()}
    assert list(scored) == [1]
    assert scored[1].margin == 0.0 and scored[1].probability == 0.5 and scored[1].prediction == 0.0
    problems = {(r.id, r.column_name): (r.problem, r.value)
                for r in scoring.scoring_problems(df, model, ["id"]).collect()}
    assert problems == {(2, "x"): ("nan", "NaN"), (3, "x"): ("null", None),
                        (4, "g"): ("unseen", "A"), (5, "g"): ("null", None)}


def test_auc_and_confusion_on_small_scores(spark):
    pos, neg = [0.9, 0.7, 0.5], [0.7, 0.6, 0.4, 0.2, 0.1]
    rows = [(1, s, 1.0 if s > 0.5 else 0.0) for s in pos] + [(0, s, 1.0 if s > 0.5 else 0.0) for s in neg]
    df = spark.createDataFrame(rows, "target int, margin double, prediction double")
    assert evaluation.area_under_roc(df, "margin", "target") == pytest.approx(0.833333, abs=1e-6)
    conf = evaluation.confusion_matrix(df).first()
    assert (conf.tp, conf.fp, conf.fn, conf.tn) == (2, 2, 1, 3)
    m = evaluation.classification_metrics(evaluation.confusion_matrix(df)).first()
    assert (m.accuracy, m.precision, m.recall) == pytest.approx((0.625, 0.5, 2 / 3))


def test_metrics_null_without_predicted_positives(spark):
    df = spark.createDataFrame([(1, 0.0), (0, 0.0)], "target int, prediction double")
    m = evaluation.classification_metrics(evaluation.confusion_matrix(df)).first()
    assert m.precision is None and m.accuracy == 0.5 and m.recall == 0.0
    assert evaluation.area_under_roc(spark.createDataFrame([(1, 0.3)], "target int, margin double")) is None


def test_exact_quartiles_match_brute_force(spark):
    values = [5, 1, 1, 3, None, 9, 9, 9, 2, 7, 4, 4, 8]
    df = spark.createDataFrame([(v,) for v in values], "x int").repartition(5)
    got = profiling.exact_quartiles(df, ["x"]).first()
    xs = sorted(v for v in values if v is not None)
    for p in (25, 50, 75):
        want = next(v for i, v in enumerate(xs) if (i + 1) * 100 >= p * len(xs))
        assert got[f"p{p}"] == want


def test_running_total_spans_partitions(spark):
    rows = [("a", float(i), 1) for i in range(100)] + [("b", float(i), 2) for i in range(10)]
    df = spark.createDataFrame(rows, "g string, k double, w int")
    from churnkit.functions.ordering import running_total
    got = {(r.g, r.k): r.cum for r in running_total(df, ["g"], "k", "w", "cum", num_partitions=7).collect()}
    assert got[("a", 99.0)] == 100 and got[("a", 0.0)] == 1 and got[("b", 9.0)] == 20


def test_split_is_by_id_and_independent_of_partitioning(spark):
    df = spark.range(0, 20000).select((F.col("id") % 5000).alias("CLIENTNUM"))
    side = sampling.split_side("CLIENTNUM")
    a = {(r.CLIENTNUM, r.s) for r in df.select("CLIENTNUM", side.alias("s")).distinct().collect()}
    b = {(r.CLIENTNUM, r.s) for r in df.repartition(13).select("CLIENTNUM", side.alias("s")).distinct().collect()}
    assert a == b and len(a) == 5000  # every copy of an id on one side
    share = sum(1 for _, s in a if s == "train") / 5000
    assert abs(share - 0.7) <= 3 * math.sqrt(0.21 / 5000)


def test_churn_columns_are_configurable(spark):
    cols = ChurnColumns(id_col="cid", outcome_col="status", negative_value="stayed", trailing=0)
    df = spark.createDataFrame([(1, "stayed", 3.0), (2, "left", 4.0)], "cid int, status string, x double")
    out = prepare.prepare_training_rows(df, cols, carry_id=True)
    assert out.columns == ["status", "x", "target", "cid"]
    assert [r.target for r in out.orderBy("cid").collect()] == [0, 1]


def test_chi_square_bins_group_close_values(spark):
    rows = [(0, [0.01]), (0, [0.02]), (1, [0.93]), (1, [0.97])]
    df = spark.createDataFrame(rows, "target int, v array<double>")
    exact = features.chi_square_scores(df, "v", "target").first()
    binned = features.chi_square_scores(df, "v", "target", bins=2).first()
    assert (exact.dof, binned.dof) == (3, 1)
    assert binned.statistic == pytest.approx(4.0)


def test_pipeline_rejects_unknown_invalid_mode():
    from churnkit.operators.staged_model import churn_pipeline
    from churnkit.operators.training import Candidate
    with pytest.raises(ValueError):
        churn_pipeline(["x"], ["g"], Candidate(1, 0.1, True, 0.0), handle_invalid="keep")


def test_skip_mode_drops_unscorable_rows(spark):
    from churnkit.operators.staged_model import churn_pipeline
    from churnkit.operators.training import Candidate
    train = spark.createDataFrame([(float(i), "a" if i % 2 else "b", i % 2) for i in range(20)],
                                  "x double, g string, target int")
    model = churn_pipeline(["x"], ["g"], Candidate(1, 0.1, True, 0.0), handle_invalid="skip").fit(train)
    new = spark.createDataFrame([(1.0, "a"), (None, "a"), (2.0, "zzz")], "x double, g string")
    assert model.transform(new).count() == 1


def test_scoring_names_missing_model_inputs(spark):
    model = _model_table(spark, 2.0)
    df = spark.createDataFrame([(1, 1.0)], "id int, x double")
    with pytest.raises(ValueError, match="lacks model inputs: g"):
        scoring.score(df, model)
