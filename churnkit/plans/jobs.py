"""The two end-to-end jobs: train a churn model, and score a file of customers.

``train_job`` splits customers 70/30 by a hash of their id before anything is
fitted, balances and fits features on the training side only, tunes the
classifier on an inner id split, fits the six stock stages with the winning
parameters and evaluates them on the held-out customers.  It saves the
pipeline (loadable with plain Spark), its table form, and Parquet reports.

``score_job`` loads a saved pipeline, scores a CSV file and exports the ids
predicted to churn as one headerless CSV file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.config import DEFAULT_COLUMNS as COLS
from churnkit.operators import correlation, evaluation, profiling, scoring, staged_model, training
from churnkit.operators.scoring import TermModel
from churnkit.plans.model_reports import holdout_run
from churnkit.session import fresh_dir, temporary_checkpoint
from churnkit.sources.csv_files import csv_scan, csv_sink
from churnkit.operators.prepare import drop_columns, prepare_training_rows, columns_by_role


def train_job(spark: SparkSession, holders: DataFrame, grid: DataFrame, out_dir: str) -> DataFrame:
    """Train, evaluate and save below ``out_dir``; returns one row per written artifact (name, path, rows).

    ``out_dir`` must not hold an earlier run's artifacts: existing outputs are an error, never deleted.
    """
    written: list[tuple[str, str, int]] = []

    def save(name: str, df: DataFrame) -> None:
        path = f"{out_dir}/reports/{name}"
        df.write.parquet(path)
        written.append((name, path, spark.read.parquet(path).count()))

    trimmed = drop_columns(holders, [COLS.id_col], COLS.trailing)
    numeric = columns_by_role(trimmed, "numeric", COLS)
    save("column_profile", profiling.column_profile(trimmed))
    save("numeric_summary", profiling.numeric_summary(trimmed, numeric, exact=False))
    prepared = prepare_training_rows(holders, COLS, carry_id=True)
    save("class_counts", profiling.value_counts(prepared, COLS.label_col))

    result = holdout_run(spark, prepared, training.read_grid(grid))
    fit = result.fit
    save("balanced_class_counts", profiling.value_counts(fit.rows.balanced, COLS.label_col))
    save("correlated_pairs", correlation.correlated_pairs(fit.correlations, 0.6))
    save("chi_square_scores", fit.scores)

    scores = result.test_scored.select(COLS.label_col, "margin", "prediction")
    with temporary_checkpoint(scores, "held-out-scores") as scored:
        auc = evaluation.area_under_roc(scored, "margin", COLS.label_col, 0)
        conf = evaluation.confusion_matrix(scored, COLS.label_col)
        c = result.candidate
        evaluation_row = conf.select(
            F.lit(c.candidate_id).alias("candidate_id"), F.lit(c.reg_param).alias("reg_param"),
            F.lit(c.fit_intercept).alias("fit_intercept"), F.lit(c.elastic_net_param).alias("elastic_net_param"),
            F.lit(result.validation_auc).cast("double").alias("validation_auc"),
            F.lit(auc).cast("double").alias("test_auc"), "*", *evaluation.metric_columns())
        save("holdout_evaluation", evaluation_row)

    model_path = f"{out_dir}/model"
    staged_model.save_pipeline(result.model, model_path)
    written.append(("model", model_path, len(result.model.stages)))
    terms_path = f"{out_dir}/model_terms"
    staged_model.pipeline_terms(spark, staged_model.load_pipeline(model_path)).write.parquet(terms_path)
    written.append(("model_terms", terms_path, spark.read.parquet(terms_path).count()))
    return spark.createDataFrame(written, "artifact string, path string, rows bigint")


def train_churn_model(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The training job on the labelled snapshot and the tuning grid of ``folder``."""
    out = out_dir or fresh_dir(spark, "churn-model")
    holders = spark.read.parquet(f"{folder.rstrip('/')}/holders.parquet")
    grid = spark.read.parquet(f"{folder.rstrip('/')}/grid_candidates.parquet")
    return train_job(spark, holders, grid, out)


def score_job(spark: SparkSession, model_path: str, input_path: str, output_path: str,
              schema=None, files: int | None = 1, quarantine_path: str | None = None) -> str:
    """Score a CSV file with a saved pipeline and export the flagged ids, no header.

    Rows that the saved stages cannot encode (a null, NaN or unseen value) are not
    scored; each such value is written to a quarantine table, whose path is returned.
    Neither output path may exist yet.
    """
    model = staged_model.load_pipeline(model_path)
    terms = TermModel.from_table(staged_model.pipeline_terms(spark, model))
    data = csv_scan(spark, input_path, schema)
    quarantine = quarantine_path or fresh_dir(spark, "csv-quarantine")
    scoring.scoring_problems(data, terms, [COLS.id_col]).write.parquet(quarantine)
    usable = data.filter(terms.scorable(data.schema))
    csv_sink(scoring.flagged_ids(model.transform(usable), COLS.id_col), output_path, files=files)
    return quarantine
