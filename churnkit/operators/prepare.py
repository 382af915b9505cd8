"""Trim, label and split a labelled customer table by role.

All functions are narrow projections or filters: no shuffle, and Catalyst
pushes the filters and the column pruning into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.config import DEFAULT_COLUMNS, ChurnColumns

# Types that are neither numeric nor categorical features.
_OTHER_TYPES = (T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BinaryType)


def trailing_columns(df: DataFrame, trailing: int) -> list[str]:
    """The last ``trailing`` column names; none when ``trailing`` is 0."""
    if trailing <= 0:
        return []
    return df.columns[-trailing:]


def drop_columns(df: DataFrame, names: list[str] | tuple[str, ...] = (), trailing: int = 2) -> DataFrame:
    """Drop the named columns and the last ``trailing`` columns by position.

    A named column that is absent is ignored.
    """
    doomed = set(trailing_columns(df, trailing)) | {n for n in names if n in df.columns}
    return df.select([c for c in df.columns if c not in doomed])


def binary_label(df: DataFrame, cols: ChurnColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Append the 0/1 target: 0 only for the exact negative value, else 1 (null included)."""
    is_negative = F.col(cols.outcome_col) == F.lit(cols.negative_value)
    return df.withColumn(cols.label_col, F.when(is_negative, F.lit(0)).otherwise(F.lit(1)).cast("int"))


def prepare_training_rows(holders: DataFrame, cols: ChurnColumns = DEFAULT_COLUMNS,
                          carry_id: bool = False) -> DataFrame:
    """Model inputs plus target: the id and trailing columns removed, target appended.

    With ``carry_id`` the id is kept as the last column, after the target, so
    later steps (splitting by customer) can use it without it becoming a feature.
    """
    kept = drop_columns(holders, [cols.id_col], cols.trailing).columns
    extra = [cols.id_col] if carry_id else []
    labelled = binary_label(holders.select(*kept, *extra), cols)
    return labelled.select(*kept, cols.label_col, *extra)


def class_rows(df: DataFrame, value: int, cols: ChurnColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Rows of one class."""
    return df.filter(F.col(cols.label_col) == F.lit(value))


def column_role(field: T.StructField, outcome_col: str) -> str:
    if field.name == outcome_col:
        return "outcome"
    if isinstance(field.dataType, T.StringType):
        return "categorical"
    if isinstance(field.dataType, T.NumericType):
        return "numeric"
    return "other"


def columns_by_role(df: DataFrame, role: str, cols: ChurnColumns = DEFAULT_COLUMNS,
                    exclude: tuple[str, ...] = ()) -> list[str]:
    """Column names of one role in schema order; id, outcome and target are never features."""
    skip = {cols.id_col, cols.label_col, *exclude}
    return [f.name for f in df.schema.fields
            if f.name not in skip and column_role(f, cols.outcome_col) == role]


def column_roles(spark: SparkSession, df: DataFrame, cols: ChurnColumns = DEFAULT_COLUMNS) -> DataFrame:
    """One row per column: name, position, Spark type name and role. Reads only the schema."""
    rows = [(f.name, i, f.dataType.simpleString(), column_role(f, cols.outcome_col))
            for i, f in enumerate(df.schema.fields)]
    schema = "column_name string, position int, data_type string, role string"
    return spark.createDataFrame(rows, schema)
