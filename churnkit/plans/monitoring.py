"""Monitoring a saved churn model: calibration, input drift and what became of its predictions.

The first two reports are small groupings over wide scans: scores are column
expressions, bins come from the model's own ranges (no extra pass to find
them), and partial aggregation keeps the shuffles to one row per bin and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.config import DEFAULT_COLUMNS as COLS
from churnkit.functions.times import utc_date
from churnkit.operators import evaluation, feed, period_profiles, prepare, resampling, scoring
from churnkit.operators.scoring import TermModel
from churnkit.plans.feed_reports import holder_scores, requests, saved_model
from churnkit.session import fresh_dir, reliable_checkpoint
from churnkit.sources.tables import read_table

BANDS = 10
DRIFT_BINS = 10
# Share given to a bin with no rows, so the log ratio stays finite.
EMPTY_SHARE = 1e-4


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenth of predicted churn probability: rows, mean probability and observed churn rate."""
    scored = holder_scores(spark, folder)
    band = F.least(F.floor(F.col("probability") * BANDS), F.lit(BANDS - 1)).cast("int")
    return scored.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("probability").alias("mean_probability"),
        F.count_if(F.col(COLS.label_col) == 1).alias("churned"),
        F.avg(F.col(COLS.label_col).cast("double")).alias("churn_rate"))


def input_bins(model: TermModel) -> list[tuple[str, Column]]:
    """(column, bin label) per model input: ten equal-width bins over the model's
    range for numeric inputs (values outside go to the edge bins), the value
    itself for categorical inputs, and 'null' for missing values."""
    ranges = {t.column_name: (t.min_value, t.max_value) for t in model.terms if t.kind == "numeric"}
    out = []
    for c in model.feature_columns:
        col = F.col(c)
        if c in ranges:
            lo, hi = ranges[c]
            width = (hi - lo) / DRIFT_BINS if hi is not None and lo is not None and hi > lo else None
            if width is None:
                # A missing or empty range puts every value in bin 0.
                idx = F.lit(0)
            else:
                idx = F.least(F.greatest(F.floor((col.cast("double") - F.lit(lo)) / F.lit(width)), F.lit(0)),
                              F.lit(DRIFT_BINS - 1))
            label = F.when(F.isnan(col.cast("double")), F.lit("nan")).otherwise(idx.cast("string"))
        else:
            label = col
        out.append((c, F.when(col.isNull(), F.lit("null")).otherwise(label)))
    return out


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Population stability index of every model input, per arrival month of the feed,
    against the labelled snapshot: sum over bins of (c - r) * ln(c / r), with c and r
    the bin's share of the month's and of the snapshot's rows (empty bins count as 1e-4)."""
    model = saved_model(spark, folder)
    bins = input_bins(model)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), b.alias("bin")) for c, b in bins])
    # The bin counts are small and used several times below: each table is read once for them.
    reference = reliable_checkpoint(read_table(spark, folder, "holders").select(F.inline(pairs))
                                    .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("ref_n")), "bins")
    month = F.date_format(utc_date(F.col("received_at")), "yyyy-MM").alias("month")
    current = reliable_checkpoint(requests(spark, folder).select(month, F.inline(pairs))
                                  .groupBy("month", "column_name", "bin").agg(F.count(F.lit(1)).alias("cur_n")), "bins")
    ref_total = reference.groupBy("column_name").agg(F.sum("ref_n").alias("ref_total"))
    cur_total = current.groupBy("month", "column_name").agg(F.sum("cur_n").alias("cur_total"))
    # Every (month, column) pairs with the snapshot's bins and its own: both sides are
    # bounded by months x columns x bins, so these joins move little data.
    months = cur_total.select("month", "column_name")
    grid = (months.join(reference.select("column_name", "bin"), "column_name")
            .unionByName(current.select("month", "column_name", "bin")).distinct())
    shares = (grid.join(reference, ["column_name", "bin"], "left")
              .join(current, ["month", "column_name", "bin"], "left")
              .join(ref_total, "column_name").join(cur_total, ["month", "column_name"]))
    r = F.greatest(F.coalesce(F.col("ref_n"), F.lit(0)) / F.col("ref_total"), F.lit(EMPTY_SHARE))
    c = F.greatest(F.coalesce(F.col("cur_n"), F.lit(0)) / F.col("cur_total"), F.lit(EMPTY_SHARE))
    return shares.groupBy("column_name", "month").agg(
        F.sum((c - r) * F.log(c / r)).alias("psi"),
        F.first("cur_total").alias("rows"))


def prediction_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of the snapshot scored: what became of the customers whose churn was predicted or not.

    The outcome of a request is the customer's first export after its snapshot; requests
    without one are ``open``.  Requests are counted per customer and snapshot time
    before they meet the exports, so an account with very many requests is as light as
    any other, and exports are one short list per customer.
    """
    scored = scoring.score(requests(spark, folder), saved_model(spark, folder))
    counted = (feed.dedupe_requests(scored.select("request_id", COLS.id_col, "snapshot_at", "prediction"))
               .groupBy(COLS.id_col, "snapshot_at", "prediction").agg(F.count(F.lit(1)).alias("n")))
    exports = prepare.binary_label(read_table(spark, folder, "holder_exports"), COLS)
    outcomes = exports.groupBy(COLS.id_col).agg(
        F.array_sort(F.collect_set(F.struct("exported_at", COLS.label_col))).alias("outcomes"))
    later = F.filter("outcomes", lambda o: o["exported_at"] > F.col("snapshot_at"))
    known = counted.join(outcomes, COLS.id_col, "left").select(
        F.trunc(utc_date(F.col("snapshot_at")), "month").alias("month"), "n", "prediction",
        F.get(later, F.lit(0))[COLS.label_col].alias("outcome"))

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(F.lit(0)))

    y, p = F.col("outcome"), F.col("prediction")
    counts = known.groupBy("month").agg(
        F.sum("n").alias("scored"), total(y.isNull()).alias("open"),
        total((y == 1) & (p == 1.0)).alias("tp"), total((y == 0) & (p == 1.0)).alias("fp"),
        total((y == 1) & (p == 0.0)).alias("fn"), total((y == 0) & (p == 0.0)).alias("tn"))
    _, precision, recall = evaluation.metric_columns()
    return counts.select("*", precision, recall)


def model_metric_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, precision, recall and ROC AUC of the saved model, and how far each could be off by chance."""
    return resampling.metric_intervals(holder_scores(spark, folder), COLS.id_col, "margin", COLS.label_col)


def feed_period_profiles(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Numeric model inputs of the request feed by day, week and month.

    Daily profiles are kept below ``store``; a later run with the same one only reads newer requests.
    """
    model = saved_model(spark, folder)
    numeric = [c for c in requests(spark, folder).columns if c in model.feature_columns and c not in model.categorical_columns]
    return period_profiles.period_profiles(period_profiles.add_new_days(requests(spark, folder), store or fresh_dir(spark, "feed-profiles"), numeric))
