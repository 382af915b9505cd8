"""Fitting, tuning and evaluating the churn classifier.

Training rows are the usable oversampled rows with the selected scaled slots
packed into an MLlib vector.  That table is written to the shared checkpoint
folder before any fit, so the iterative solver (one distributed aggregation
per iteration, many fits per grid) never recomputes the feature pipeline and
survives the loss of executors.  It is removed once its fits are over.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.config import DEFAULT_COLUMNS as COLS
from churnkit.operators import evaluation, features, prepare, sampling, staged_model, training
from churnkit.operators.scoring import TermModel
from churnkit.operators.shared_fits import LinearFit, fit_many
from churnkit.operators.training import Candidate
from churnkit.plans.feature_reports import (FeatureFit, TrainingRows, fit_features, rows_where, snapshot_features,
                                           snapshot_training_rows, training_rows)
from churnkit.plans.snapshot_reports import prepared
from churnkit.session import fresh_dir, persist, temporary_checkpoint
from churnkit.sources.tables import publish_version, read_table

# The first fit of the workflow: strong elastic-net regularisation.
FIRST_FIT = Candidate(0, reg_param=0.2, fit_intercept=True, elastic_net_param=0.8, max_iter=1000)
# The quick ridge fit of the minimum churn slice.
RIDGE_FIT = Candidate(0, reg_param=0.01, fit_intercept=True, elastic_net_param=0.0, max_iter=1000)
TUNING_SALT = "tune-7"
HOLDOUT_SALT = "split-42"


def training_vectors(fit: FeatureFit, rows: DataFrame | None = None) -> DataFrame:
    """(id, target, features) of the fit's usable rows, or of others."""
    table = training.with_vector(fit.usable if rows is None else rows, fit.selected_scaled())
    return table.select(COLS.id_col, COLS.label_col, "features")


def training_table(fit: FeatureFit, rows: DataFrame | None = None) -> AbstractContextManager[DataFrame]:
    """``training_vectors``, written for as long as a ``with`` block fits on them."""
    return temporary_checkpoint(training_vectors(fit, rows), "training-vectors")


def slot_table(fit: FeatureFit, rows: DataFrame | None = None) -> AbstractContextManager[DataFrame]:
    """The target and the selected scaled slots as plain columns (``slot_columns``), written like ``training_table``."""
    slots = [x.cast("double").alias(name) for x, name in zip(fit.selected_scaled(), slot_columns(fit))]
    return temporary_checkpoint((fit.usable if rows is None else rows).select(COLS.label_col, *slots), "training-vectors")


def slot_columns(fit: FeatureFit) -> list[str]:
    return [f"slot_{i}" for i in fit.selected]


def selected_terms(fit: FeatureFit) -> tuple[list[str], list[int]]:
    chosen = fit.selected_slots()
    return [s.term for s in chosen], [s.slot for s in chosen]


def margin_scored(model, df: DataFrame) -> DataFrame:
    """Transform and expose the margin (second raw-prediction entry) as a column."""
    out = model.transform(df)
    return out.withColumn("margin", vector_to_array(F.col("rawPrediction"))[1])


def logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the first elastic-net fit (reg 0.2, L1 share 0.8) on the selected slots."""
    fit = snapshot_features(spark, folder)
    with training_table(fit) as table:
        model = training.fit(table, FIRST_FIT)
    return training.coefficient_table(spark, model, *selected_terms(fit))


def candidate_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients and minimised objective of every grid candidate, fitted on all training rows."""
    fit = snapshot_features(spark, folder)
    grid = saved_grid(spark, folder)
    slots = slot_columns(fit)
    with slot_table(fit) as table:
        models = fit_many(table, slots, grid, COLS.label_col)
        objs = training.objectives(table, [F.col(c) for c in slots], COLS.label_col, list(zip(grid, models)))
    terms, slots = selected_terms(fit)
    rows = []
    for c, m, obj in zip(grid, models, objs):
        for term, slot, w in training.coefficient_rows(m, terms, slots):
            rows.append((c.candidate_id, term, slot, w, obj))
    return spark.createDataFrame(rows, "candidate_id int, term string, slot int, coefficient double, objective double")


def training_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and exact ROC AUC of the first fit on its own training rows."""
    fit = snapshot_features(spark, folder)
    with training_table(fit) as table:
        model = training.fit(table, FIRST_FIT)
        return evaluation.accuracy_and_auc(spark, margin_scored(model, table), COLS.label_col)


@dataclass
class GridResult:
    candidates: list[Candidate]
    aucs: list[float | None]

    @property
    def best(self) -> tuple[Candidate, float | None]:
        scored = [(a if a is not None else float("-inf"), -c.candidate_id, c, a)
                  for c, a in zip(self.candidates, self.aucs)]
        _, _, c, a = max(scored)
        return c, a

    def table(self, spark: SparkSession) -> DataFrame:
        order = sorted(range(len(self.candidates)),
                       key=lambda i: (-(self.aucs[i] if self.aucs[i] is not None else float("-inf")),
                                      self.candidates[i].candidate_id))
        rank = {i: r + 1 for r, i in enumerate(order)}
        rows = [(c.candidate_id, c.reg_param, c.fit_intercept, c.elastic_net_param, c.max_iter, a, rank[i])
                for i, (c, a) in enumerate(zip(self.candidates, self.aucs))]
        return spark.createDataFrame(rows, "candidate_id int, reg_param double, fit_intercept boolean, "
                                           "elastic_net_param double, max_iter int, validation_auc double, "
                                           "rank int")


def search_grid(rows: TrainingRows, grid: list[Candidate], train_ratio: float = 0.7,
                salt: str = TUNING_SALT) -> GridResult:
    """Validation AUC of every candidate on an id-keyed split (copies of an id stay together).

    Features are fitted on the training side only, so validation rows shape
    nothing but the choice.  All candidates are fitted together; four
    at a time are ranked on the validation rows.
    """
    side = sampling.split_side(COLS.id_col, train_ratio, salt)
    fit = fit_features(rows_where(rows, side == "train"))
    held_back = features.usable_rows(rows.balanced.filter(side == "test"), fit.kept, rows.categorical)
    slots = slot_columns(fit)
    with slot_table(fit) as train, slot_table(fit, rows=held_back) as valid:
        models = fit_many(train, slots, grid, COLS.label_col)
        counts = evaluation.class_totals(valid, COLS.label_col)

        def auc(model: LinearFit) -> float | None:
            margin = training.linear([F.col(c) for c in slots], model.coefficients.toArray(), model.intercept)
            return evaluation.area_under_roc(valid.select(margin.alias("margin"), COLS.label_col), "margin",
                                             COLS.label_col, 0, counts)

        with ThreadPoolExecutor(max_workers=4) as pool:
            return GridResult(grid, list(pool.map(auc, models)))


def saved_grid(spark: SparkSession, folder: str) -> list[Candidate]:
    return training.read_grid(read_table(spark, folder, "grid_candidates"))


def grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Validation AUC and rank of the 18 grid candidates (70/30 split by customer id)."""
    return search_grid(snapshot_training_rows(spark, folder), saved_grid(spark, folder)).table(spark)


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    """The best candidate by validation AUC, refitted on all tuning rows: parameters and coefficients."""
    rows = snapshot_training_rows(spark, folder)
    best, auc = search_grid(rows, saved_grid(spark, folder)).best
    fit = fit_features(rows)
    with training_table(fit) as table:
        model = training.fit(table, best)
    rows = [(best.candidate_id, best.reg_param, best.fit_intercept, best.elastic_net_param, auc, t, s, w)
            for t, s, w in training.coefficient_rows(model, *selected_terms(fit))]
    return spark.createDataFrame(rows, "candidate_id int, reg_param double, fit_intercept boolean, "
                                       "elastic_net_param double, validation_auc double, term string, "
                                       "slot int, coefficient double")


def fit_staged_model(fit: FeatureFit, candidate: Candidate):
    """Fit the six stock stages on the usable training rows, which are written once for all of them."""
    stages = staged_model.churn_pipeline(fit.kept, fit.rows.categorical, candidate, COLS.label_col)
    columns = fit.usable.select(*fit.kept, *fit.rows.categorical, COLS.label_col)
    with temporary_checkpoint(columns, "training-rows") as table:
        return stages.fit(table)


def staged_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Tune on the grid, fit indexer to classifier as one pipeline, save it and return its terms."""
    rows = snapshot_training_rows(spark, folder)
    best, _ = search_grid(rows, saved_grid(spark, folder)).best
    model = fit_staged_model(fit_features(rows), best)
    path = fresh_dir(spark, "staged-model")
    staged_model.save_pipeline(model, path, overwrite=True)
    return staged_model.pipeline_terms(spark, staged_model.load_pipeline(path))


@dataclass
class HoldoutResult:
    candidate: Candidate
    validation_auc: float | None
    model: object
    fit: FeatureFit
    test_rows: DataFrame
    test_scored: DataFrame


def holdout_run(spark: SparkSession, prepared_rows: DataFrame, grid: list[Candidate],
                salt: str = HOLDOUT_SALT, balance_first: bool = False) -> HoldoutResult:
    """Split customers first; balance, fit features, tune and fit on the training side only.

    With ``balance_first`` the whole table is oversampled before the split and
    the held-out side keeps its copies, so class balance is the same on both
    sides; the split still keeps every copy of a customer on one side.
    """
    side = sampling.split_side(COLS.id_col, 0.7, salt)
    if balance_first:
        whole = training_rows(prepared_rows)
        train_rows = rows_where(whole, side == "train")
        test_prepared = whole.balanced.filter(side == "test")
    else:
        train_rows = training_rows(prepared_rows.filter(side == "train"))
        test_prepared = prepared_rows.filter(side == "test")
    best, auc = search_grid(train_rows, grid).best
    fit = fit_features(train_rows)
    model = fit_staged_model(fit, best)
    usable_test = features.usable_rows(test_prepared, fit.kept, fit.rows.categorical)
    # Categories never seen in training cannot be encoded: such test rows are left out.
    for c, known in zip(fit.rows.categorical, model.stages[0].labelsArray):
        usable_test = usable_test.filter(F.col(c).isin(list(known)))
    return HoldoutResult(best, auc, model, fit, test_prepared, margin_scored(model, usable_test))


def holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out AUC, confusion counts and ratios of the tuned model (no test row seen in training).

    ``unscored_rows`` are held-out rows with a null, or with a category that training never saw.
    """
    grid = saved_grid(spark, folder)
    result = holdout_run(spark, prepared(spark, folder, carry_id=True), grid)
    scored = persist(result.test_scored.select(COLS.label_col, "margin", "prediction"))
    auc = evaluation.area_under_roc(scored, "margin", COLS.label_col, 0)
    conf = evaluation.confusion_matrix(scored, COLS.label_col).first()
    scored.unpersist()
    c = result.candidate
    tp, fp, fn, tn = (int(conf[k]) for k in ("tp", "fp", "fn", "tn"))
    row = (c.candidate_id, c.reg_param, c.fit_intercept, c.elastic_net_param, result.validation_auc,
           auc, tp, fp, fn, tn, result.test_rows.count() - tp - fp - fn - tn)
    out = spark.createDataFrame([row], "candidate_id int, reg_param double, fit_intercept boolean, "
                                       "elastic_net_param double, validation_auc double, test_auc double, "
                                       "tp bigint, fp bigint, fn bigint, tn bigint, unscored_rows bigint")
    return out.select("*", *evaluation.metric_columns())


def minimum_slice_flagged_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids the quick ridge model flags: balance, encode and scale every input, fit, score the snapshot.

    No correlation pruning or slot selection: the smallest end-to-end path
    from labelled snapshot to customers predicted to churn.
    """
    rows = training_rows(prepared(spark, folder, carry_id=True))
    usable = features.usable_rows(rows.balanced, rows.numeric, rows.categorical)
    layout = features.fit_layout(usable, rows.numeric, rows.categorical)
    scaled = layout.scaled_exprs()
    vectors = training.with_vector(usable, scaled).select(COLS.id_col, COLS.label_col, "features")
    with temporary_checkpoint(vectors, "training-vectors") as table:
        model = training.fit(table, RIDGE_FIT)
    snapshot = features.usable_rows(rows.prepared, rows.numeric, rows.categorical)
    for c in layout.categorical:
        snapshot = snapshot.filter(F.col(c).isin(layout.vocab[c]))
    scored = margin_scored(model, training.with_vector(snapshot, scaled))
    return (scored.filter(F.col("prediction") == 1.0)
            .select(COLS.id_col, vector_to_array(F.col("probability"))[1].alias("probability")))


def retrain_and_promote(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Train a new model on the inputs of the saved one and publish it if it ranks held-out customers better.

    Customers whose id ends in 0, 1 or 2 are held out from everything the new model
    learns.  Both models are compared on the held-out rows that the saved one can
    score; to the new one, a category it never saw is none of its known ones.  The new model's terms
    become the newest version below ``model_path``; without promotion nothing is written there.
    """
    saved = TermModel.from_table(read_table(spark, folder, "model_terms"))
    snapshot = prepare.binary_label(read_table(spark, folder, "holders"), COLS)
    inputs = snapshot.select(COLS.id_col, COLS.label_col, *saved.feature_columns)
    held_out = F.pmod(F.col(COLS.id_col), F.lit(10)) < 3
    rows = training_rows(inputs.filter(~held_out))
    best, _ = search_grid(rows, saved_grid(spark, folder)).best
    terms = staged_model.pipeline_terms(spark, fit_staged_model(fit_features(rows), best))
    new = TermModel.from_table(terms)

    test = inputs.filter(held_out)
    margins = test.filter(saved.scorable(test.schema)).select(
        COLS.label_col, saved.margin().alias("old"), new.margin().alias("new"))
    with temporary_checkpoint(margins, "held-out-margins") as scored:
        totals = evaluation.class_totals(scored, COLS.label_col)
        old_auc, new_auc = (evaluation.area_under_roc(scored, m, COLS.label_col, 0, totals) for m in ("old", "new"))
    promoted = old_auc is not None and new_auc is not None and new_auc > old_auc
    if promoted:
        publish_version(terms, model_path or fresh_dir(spark, "promoted-model"))
    row = (sum(totals), test.count() - sum(totals), old_auc, new_auc, promoted)
    return spark.createDataFrame([row], "held_out_rows bigint, unscored_rows bigint, old_auc double, new_auc double, "
                                        "promoted boolean")
