"""Profiles of the labelled customer snapshot and the prepared training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.config import DEFAULT_COLUMNS as COLS
from churnkit.operators import prepare, profiling, sampling
from churnkit.session import fresh_dir
from churnkit.sources.tables import read_table, write_table


def holders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "holders")


def trimmed(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.drop_columns(holders(spark, folder), [COLS.id_col], COLS.trailing)


def prepared(spark: SparkSession, folder: str, carry_id: bool = False) -> DataFrame:
    return prepare.prepare_training_rows(holders(spark, folder), COLS, carry_id)


def numeric_inputs(df: DataFrame) -> list[str]:
    return prepare.columns_by_role(df, "numeric", COLS)


def categorical_inputs(df: DataFrame) -> list[str]:
    return prepare.columns_by_role(df, "categorical", COLS, exclude=(COLS.outcome_col,))


def drop_id_and_trailing(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot without the id and the trailing columns, rows untouched."""
    return trimmed(spark, folder)


def column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Role of each trimmed column: outcome, categorical, numeric or other."""
    return prepare.column_roles(spark, trimmed(spark, folder), COLS)


def binary_label(spark: SparkSession, folder: str) -> DataFrame:
    """Id, raw outcome and the 0/1 target of every snapshot row."""
    labelled = prepare.binary_label(holders(spark, folder), COLS)
    return labelled.select(COLS.id_col, COLS.outcome_col, COLS.label_col)


def prepare_training_table(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the prepared training rows as a Parquet table and return it.

    Without ``out_path`` the table goes to a new folder of this run, written in
    overwrite mode; an ``out_path`` that already exists is an error, never deleted.
    """
    if out_path is None:
        return write_table(prepared(spark, folder), fresh_dir(spark, "training-table"), overwrite=True)
    return write_table(prepared(spark, folder), out_path)


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per target class of the prepared rows."""
    return profiling.value_counts(prepared(spark, folder), COLS.label_col)


def imbalance_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """n0, n1 and the repeat factor k = n0 div n1."""
    return profiling.imbalance_ratio(prepared(spark, folder), COLS.label_col)


def minority_class_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared rows of the churned class."""
    return prepare.class_rows(prepared(spark, folder), 1, COLS)


def replicate_minority(spark: SparkSession, folder: str) -> DataFrame:
    """Churned prepared rows, each repeated k = max(1, n0 div n1) times."""
    rows = prepared(spark, folder)
    n0, n1 = profiling.class_sizes(rows, COLS.label_col)
    k = max(1, n0 // n1) if n1 else 1
    return sampling.replicate_rows(prepare.class_rows(rows, 1, COLS), k)


def oversampled(spark: SparkSession, folder: str) -> DataFrame:
    """Negatives once, positives k times, the id carried as the last column."""
    return sampling.oversample(prepared(spark, folder, carry_id=True), COLS.label_col)


def balanced_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per class after oversampling."""
    return profiling.value_counts(oversampled(spark, folder), COLS.label_col)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Side of every customer id (hashed, 70% train) and its number of oversampled rows."""
    rows = oversampled(spark, folder)
    per_id = rows.groupBy(COLS.id_col).agg(F.count(F.lit(1)).alias("rows"))
    return per_id.select(COLS.id_col, sampling.split_side(COLS.id_col).alias("side"), "rows")


def outcome_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw outcome values, their row counts and the target each maps to."""
    counts = profiling.value_counts(holders(spark, folder), COLS.outcome_col)
    return prepare.binary_label(counts, COLS).select(COLS.outcome_col, "count", COLS.label_col)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten snapshot rows by id, then every other column (nulls first)."""
    return profiling.preview(holders(spark, folder), 10)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, columns of that type, non-null and total rows per trimmed column."""
    return profiling.column_profile(trimmed(spark, folder))


def numeric_summary_exact(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, stddev, min, exact discrete quartiles and max per numeric column."""
    df = trimmed(spark, folder)
    return profiling.numeric_summary(df, numeric_inputs(df), exact=True)


def numeric_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    """As the exact summary, with quartiles from approximate percentiles."""
    df = trimmed(spark, folder)
    return profiling.numeric_summary(df, numeric_inputs(df), exact=False)


def numeric_summary_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, stddev, min and max per numeric column and target class."""
    df = prepared(spark, folder)
    out = profiling.numeric_moments(df, numeric_inputs(df), by=[COLS.label_col])
    return out.select("column_name", COLS.label_col, "count", "mean", "stddev", "min", "max")


def age_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per customer age (null is its own group)."""
    return profiling.value_counts(holders(spark, folder), "Customer_Age")


def age_value_counts_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per customer age and target class."""
    return prepared(spark, folder).groupBy("Customer_Age", COLS.label_col).count()


def churn_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, churned rows and churn rate per categorical column and value."""
    df = prepared(spark, folder)
    return profiling.rate_by_category(df, categorical_inputs(df), COLS.label_col)


def distinct_values_per_column(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct non-null values per trimmed column, with the row count."""
    df = trimmed(spark, folder)
    return profiling.distinct_values(df, df.columns, approx=False)


def approx_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ distinct counts (about 1% error) per trimmed column."""
    df = trimmed(spark, folder)
    return profiling.distinct_values(df, df.columns, approx=True)


def duplicate_client_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ids on several snapshot rows, with row and distinct-version counts."""
    return profiling.duplicate_ids(holders(spark, folder), COLS.id_col)


def latest_holder_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One whole row per customer: the one exported last.

    Each task first keeps its own latest row per customer, so repeated exports are not all shuffled.
    """
    exports = read_table(spark, folder, "holder_exports")
    latest = exports.groupBy(COLS.id_col).agg(F.max_by(F.struct(*exports.columns), "exported_at").alias("row"))
    return latest.select("row.*")


def single_column_auc(spark: SparkSession, folder: str) -> DataFrame:
    """How well each numeric column ranks churned above other customers on its own, to find columns that leak the outcome."""
    labelled = prepare.binary_label(holders(spark, folder), COLS)
    numeric = [c for c, t in holders(spark, folder).dtypes if c != COLS.id_col and t in ("int", "bigint", "double")]
    return profiling.column_auc(labelled, numeric, COLS.label_col)
