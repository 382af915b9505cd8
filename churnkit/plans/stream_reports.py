"""Streaming jobs over the request feed, run until the available files are processed.

Each run keeps its checkpoints and output tables in a fresh folder below the
shared work folder; pass ``run_dir`` to resume an earlier run instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.config import DEFAULT_COLUMNS as COLS
from churnkit.plans.feed_reports import saved_model
from churnkit.session import fresh_dir
from churnkit.sources.tables import read_table, table_path
from churnkit.streaming import feed_stream as fs
from churnkit.streaming import flag_alerts

FLAGGED = "request_id bigint, CLIENTNUM bigint, batch_id string, received_at timestamp, margin double"
QUARANTINE = "request_id bigint, column_name string, problem string, value string, CLIENTNUM bigint"


def _feed(spark: SparkSession, folder: str, files_per_trigger: int | None) -> DataFrame:
    schema = read_table(spark, folder, "score_requests").schema
    return fs.read_feed(spark, table_path(folder, "score_requests"), schema, files_per_trigger)


def start_quarantine(spark: SparkSession, folder: str, run_dir: str, files_per_trigger: int | None = None):
    paths = fs.StreamPaths(f"{run_dir}/checkpoint-quarantine", f"{run_dir}/quarantine")
    rows = fs.quarantine_stream(_feed(spark, folder, files_per_trigger), saved_model(spark, folder))
    return fs.append_to_table(rows, paths, ["request_id", "column_name"]), paths.output


def start_flagged(spark: SparkSession, folder: str, run_dir: str, files_per_trigger: int | None = None):
    paths = fs.StreamPaths(f"{run_dir}/checkpoint-flagged", f"{run_dir}/flagged")
    rows = fs.flagged_stream(_feed(spark, folder, files_per_trigger), saved_model(spark, folder))
    return fs.append_to_table(rows, paths, ["request_id"]), paths.output


def run_quarantine(spark: SparkSession, folder: str, run_dir: str, files_per_trigger: int | None = None) -> str:
    query, output = start_quarantine(spark, folder, run_dir, files_per_trigger)
    fs.run_to_end(query)
    return output


def run_batch_report(spark: SparkSession, folder: str, run_dir: str, files_per_trigger: int | None = None) -> str:
    paths = fs.StreamPaths(f"{run_dir}/checkpoint-report", f"{run_dir}/report")
    rows = fs.batch_report_stream(_feed(spark, folder, files_per_trigger), saved_model(spark, folder))
    fs.run_to_end(fs.keep_report_updated(rows, paths))
    return paths.output


def stream_score_flagged_ids(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Stream the feed, append flagged requests to a table and quarantine unscorable ones."""
    run_dir = run_dir or fresh_dir(spark, "stream-flagged")
    # Both queries read the same landing folder and run side by side.
    quarantine, _ = start_quarantine(spark, folder, run_dir)
    flagged, output = start_flagged(spark, folder, run_dir)
    try:
        fs.run_to_end(flagged)
        fs.run_to_end(quarantine)
    finally:
        for query in (flagged, quarantine):
            query.stop()
    return spark.read.schema(f"{FLAGGED}, arrival_week date").parquet(output).drop("arrival_week")


def stream_quarantine_requests(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Stream the feed and append every unscorable request value to a quarantine table."""
    run_dir = run_dir or fresh_dir(spark, "stream-quarantine")
    output = run_quarantine(spark, folder, run_dir)
    return spark.read.schema(f"{QUARANTINE}, arrival_week date").parquet(output).drop("arrival_week")


def stream_batch_report(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Stream the feed and keep the per-batch scoring report table current."""
    run_dir = run_dir or fresh_dir(spark, "stream-report")
    return fs.latest_report(spark, run_batch_report(spark, folder, run_dir))


def stream_lasting_flag_alerts(spark: SparkSession, folder: str, run_dir: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed and list the customers who stayed flagged for at least seven days."""
    run_dir = run_dir or fresh_dir(spark, "stream-alerts")
    paths = fs.StreamPaths(f"{run_dir}/checkpoint-alerts", f"{run_dir}/flag-moments")
    fs.run_to_end(flag_alerts.keep_moments(_feed(spark, folder, files_per_trigger), saved_model(spark, folder), COLS.id_col, paths))
    return flag_alerts.lasting_flags(spark.read.parquet(paths.output), COLS.id_col)
