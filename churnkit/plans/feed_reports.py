"""Scoring reports: the request feed and the labelled snapshot under the saved model.

The saved model is the ``model_terms`` table.  Scoring is a projection of
column expressions compiled from it, so these reports are narrow scans plus,
where distinct requests are counted, two map-side-combined groupings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.config import DEFAULT_COLUMNS as COLS
from churnkit.operators import evaluation, feed, prepare, scoring
from churnkit.operators.scoring import TermModel
from churnkit.session import fresh_dir
from churnkit.sources.csv_files import csv_sink
from churnkit.sources.tables import publish_version, read_table, write_table


def saved_model(spark: SparkSession, folder: str) -> TermModel:
    return TermModel.from_table(read_table(spark, folder, "model_terms"))


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_requests")


def score_requests_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Margin, probability and prediction of every scorable request row (copies included)."""
    scored = scoring.score(requests(spark, folder), saved_model(spark, folder))
    return scored.select("request_id", COLS.id_col, "batch_id", "margin", "probability", "prediction")


def request_problems(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request and failing model input; copies of a request give one row.

    Only failing cells are exploded and de-duplicated, so the shuffle carries
    the few bad values rather than the whole feed.
    """
    bad = scoring.scoring_problems(requests(spark, folder), saved_model(spark, folder),
                                   ["request_id", COLS.id_col])
    return bad.dropDuplicates(["request_id", "column_name"]).select(
        "request_id", "column_name", "problem", "value", COLS.id_col)


def validate_scoring_input(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Write every unscorable request value to a quarantine table and return it."""
    if quarantine_path is None:
        return write_table(request_problems(spark, folder), fresh_dir(spark, "request-quarantine"), overwrite=True)
    return write_table(request_problems(spark, folder), quarantine_path)


def score_flagged_ids(spark: SparkSession, folder: str, out_path: str | None = None,
                      quarantine_path: str | None = None) -> DataFrame:
    """The scoring job: quarantine unscorable rows, export flagged ids as one headerless CSV."""
    own_folder = out_path is None
    out = fresh_dir(spark, "flagged-ids") if own_folder else out_path
    validate_scoring_input(spark, folder, quarantine_path)
    scored = scoring.score(requests(spark, folder), saved_model(spark, folder))
    csv_sink(scoring.flagged_ids(scored, COLS.id_col), out, files=1, overwrite=own_folder)
    return spark.read.schema(f"{COLS.id_col} bigint").csv(out)


def flagged_ids_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with a flagged request: flagged and scored request counts, last flagged arrival."""
    scored = scoring.score(requests(spark, folder), saved_model(spark, folder))
    return feed.flagged_owners(scored, COLS.id_col)


def batch_scoring_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered batch: distinct, scorable and flagged requests and the arrival range."""
    scored = scoring.score(requests(spark, folder), saved_model(spark, folder), keep_unscorable=True)
    return feed.batch_report(scored)


def flagged_request_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """How far each model input moves a flagged request's margin away from the average customer's, strongest first.

    The averages are one aggregation over the snapshot; ranking happens inside each
    request's row.
    """
    model = saved_model(spark, folder)
    terms = model.scaled_terms()
    snapshot = read_table(spark, folder, "holders")
    means = snapshot.where(model.scorable(snapshot.schema)).agg(*[F.avg(s) for _, s in terms]).first()
    moved: dict[str, Column] = {}
    for (term, scaled), mean in zip(terms, means):
        part = F.lit(float(term.coefficient)) * (scaled - F.lit(mean))
        moved[term.column_name] = moved[term.column_name] + part if term.column_name in moved else part
    flagged = scoring.score(requests(spark, folder), model).where("prediction = 1.0")
    once = feed.dedupe_requests(flagged.select("request_id", COLS.id_col, *moved))
    strongest_first = F.array_sort(F.array(*[
        F.struct((-c).alias("minus"), F.lit(name).alias("column_name"), c.alias("contribution")) for name, c in moved.items()]))
    return (once.select("request_id", COLS.id_col, F.posexplode(strongest_first).alias("place", "reason"))
            .select("request_id", COLS.id_col, "reason.column_name", "reason.contribution",
                    (F.col("place") + 1).alias("rank")))


def current_client_scores(spark: SparkSession, folder: str, publish_path: str | None = None) -> DataFrame:
    """Publish every customer's newest churn score and since when the customer has been flagged.

    Each run adds a version below ``publish_path``; ``sources.tables.newest_version`` reads the current one.
    """
    scored = scoring.score(requests(spark, folder), saved_model(spark, folder))
    return publish_version(feed.newest_scores(scored, COLS.id_col), publish_path or fresh_dir(spark, "client-scores"))


def dedupe_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The request feed with resent copies removed."""
    return feed.dedupe_requests(requests(spark, folder))


def requests_per_client_top20(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty customers with most distinct requests, their share of all requests and rank."""
    return feed.top_requesters(requests(spark, folder), 20, COLS.id_col)


def holder_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every scorable snapshot row scored by the saved model, next to its true target."""
    labelled = prepare.binary_label(read_table(spark, folder, "holders"), COLS)
    scored = scoring.score(labelled, saved_model(spark, folder))
    return scored.select(COLS.id_col, COLS.label_col, "margin", "probability", "prediction")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of the saved model's margins on the snapshot, with class totals."""
    return evaluation.auc_report(spark, holder_scores(spark, folder), "margin", COLS.label_col, 0)


def roc_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC from at most 1000 score bins, with exact class totals."""
    return evaluation.auc_report(spark, holder_scores(spark, folder), "margin", COLS.label_col, 1000)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """tp, fp, fn, tn of the saved model on the snapshot."""
    return evaluation.confusion_matrix(holder_scores(spark, folder), COLS.label_col)


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, precision and recall of the saved model on the snapshot."""
    return evaluation.classification_metrics(confusion_matrix(spark, folder))


def model_save_load(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Save the model table (overwriting), reload it, and score the feed with both copies.

    One row per request row: both margins and predictions and whether they agree.
    """
    terms = read_table(spark, folder, "model_terms")
    if path is None:
        target = fresh_dir(spark, "saved-model")
        write_table(terms, target, overwrite=True)
    else:
        target = path
        write_table(terms, target)
    before, after = TermModel.from_table(terms), TermModel.from_table(spark.read.parquet(target))
    feed_rows = requests(spark, folder)
    ok = before.scorable(feed_rows.schema)
    m0, m1 = before.margin(), after.margin()
    out = feed_rows.filter(ok).select(
        "request_id", COLS.id_col,
        m0.alias("margin_before"), m1.alias("margin_after"),
        scoring.prediction(scoring.probability(m0)).alias("prediction_before"),
        scoring.prediction(scoring.probability(m1)).alias("prediction_after"))
    return out.withColumn("unchanged", (F.col("margin_before") == F.col("margin_after"))
                          & (F.col("prediction_before") == F.col("prediction_after")))
