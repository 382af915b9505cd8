"""Loading raw CSV exports of the labelled snapshot, with a quarantine for bad records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.session import fresh_dir
from churnkit.sources import csv_lines
from churnkit.sources.tables import read_table, write_table


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "holder_csv_lines")


def load_holder_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of all export files (schema inferred over every file)."""
    return csv_lines.load_csv_lines(export_lines(spark, folder))


def quarantine_csv_lines(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Write records whose field count differs from their file's header to a quarantine table."""
    bad = csv_lines.bad_field_counts(export_lines(spark, folder))
    if quarantine_path is None:
        return write_table(bad, fresh_dir(spark, "csv-quarantine"), overwrite=True)
    return write_table(bad, quarantine_path)
