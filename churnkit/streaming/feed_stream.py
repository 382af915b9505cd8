"""Scoring, quarantine and batch reporting on the request feed as a stream.

The feed is a folder of Parquet files, or a single file, read with the file stream
source.  Every job keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off.

Resent copies of a request are identical rows, so a copy has the arrival time of
its original.  Output tables are partitioned by the week of arrival (in UTC), and each
micro-batch only appends rows whose key the partitions of its own weeks do not hold yet.
Weeks keep both the files and the keys to compare few.  That needs no streaming state and no watermark: files may land in any order, however
late, and a micro-batch that is replayed after a crash adds just what was missing.

The per-batch report is a small table of totals by week and batch.  Each
micro-batch counts its weeks again from the stored requests and writes the whole
table as a new version; readers take the newest complete one.  Nothing is deleted.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnkit.config import DEFAULT_COLUMNS as COLS
from churnkit.functions.times import utc_date
from churnkit.operators import scoring
from churnkit.operators.scoring import TermModel
from churnkit.session import persist
from churnkit.sources.tables import VERSION_PREFIX, newest_version

ARRIVAL = "arrival_week"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its progress and its output table."""

    checkpoint: str
    output: str


def _file_status(spark: SparkSession, path: str):
    """What the file system says about ``path``; None if nothing is there."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(target) if fs.exists(target) else None


def read_feed(spark: SparkSession, source: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream of its files; ``source`` is a folder or a single file."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    status = _file_status(spark, source)
    if status is not None and status.isFile():
        source, name = source.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def flagged_stream(stream: DataFrame, model: TermModel) -> DataFrame:
    """Requests predicted to churn: request_id, id, batch, arrival and margin."""
    scored = scoring.score(stream, model).filter(F.col("prediction") == F.lit(1.0))
    return scored.select("request_id", COLS.id_col, "batch_id", "received_at", "margin")


def quarantine_stream(stream: DataFrame, model: TermModel) -> DataFrame:
    """One row per request and failing input column."""
    bad = scoring.scoring_problems(stream, model, ["request_id", COLS.id_col, "received_at"])
    return bad.select("request_id", "column_name", "problem", "value", COLS.id_col, "received_at")


def batch_report_stream(stream: DataFrame, model: TermModel) -> DataFrame:
    """What the per-batch report needs of every request: whether it is scorable and flagged."""
    scored = scoring.score(stream, model, keep_unscorable=True)
    return scored.select("request_id", "batch_id", "received_at", F.col("scorable").cast("int").alias("scorable"),
                         F.coalesce((F.col("prediction") == F.lit(1.0)).cast("int"), F.lit(0)).alias("flagged"))


def _append_new(batch: DataFrame, table: str, keys: list[str]) -> tuple[DataFrame, Column]:
    """Append the rows of a micro-batch whose keys ``table`` lacks.

    Returns the whole table afterwards and a filter for the arrival weeks of the micro-batch.
    """
    dated = batch.withColumn(ARRIVAL, F.coalesce(F.trunc(utc_date(F.col("received_at")), "week"), F.lit("1970-01-01").cast("date")))
    same_weeks = F.col(ARRIVAL).isin([r[0] for r in dated.select(ARRIVAL).distinct().collect()])
    spark, fresh = batch.sparkSession, dated.dropDuplicates(keys)

    def stored() -> DataFrame:
        return spark.read.schema(dated.schema).parquet(table)

    if _file_status(spark, table) is not None:
        fresh = fresh.join(stored().where(same_weeks).select(*keys), keys, "left_anti").select(*dated.columns)
    fresh.write.mode("append").partitionBy(ARRIVAL).parquet(table)
    return stored(), same_weeks


def start_writing(rows: DataFrame, paths: StreamPaths, write, available_now: bool) -> StreamingQuery:
    """Hand every micro-batch to ``write``; progress is kept in ``paths.checkpoint``."""
    writer = rows.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def _start(rows: DataFrame, paths: StreamPaths, write, available_now: bool) -> StreamingQuery:
    """As ``start_writing``, with the micro-batch cached while ``write`` reads it several times."""
    def write_cached(batch: DataFrame, batch_id: int) -> None:
        batch = persist(batch)
        try:
            write(batch, batch_id)
        finally:
            batch.unpersist()

    return start_writing(rows, paths, write_cached, available_now)


def append_to_table(rows: DataFrame, paths: StreamPaths, keys: list[str], available_now: bool = True) -> StreamingQuery:
    """Keep a Parquet table with one row per key of all that the stream has brought."""
    return _start(rows, paths, lambda batch, _: _append_new(batch, paths.output, keys), available_now)


def keep_report_updated(rows: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Write a new version of the per-batch report after every micro-batch."""
    root = paths.output

    def write(batch: DataFrame, batch_id: int) -> None:
        requests, same_weeks = _append_new(batch, f"{root}/requests", ["request_id"])
        totals = requests.where(same_weeks).groupBy(ARRIVAL, "batch_id").agg(
            F.count(F.lit(1)).alias("requests"), F.sum("scorable").alias("scorable"), F.sum("flagged").alias("flagged"),
            F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
        previous = newest_version(batch.sparkSession, root)
        if previous is not None:
            totals = totals.unionByName(previous.where(~same_weeks))
        totals.write.parquet(f"{root}/{VERSION_PREFIX}{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    return _start(rows, paths, write, available_now)


def latest_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct, scorable and flagged requests and the arrival range of every delivered batch."""
    totals = newest_version(spark, root)
    if totals is None:
        raise FileNotFoundError(f"no complete report version below {root}")
    return totals.groupBy("batch_id").agg(
        *[F.sum(c).alias(c) for c in ("requests", "scorable", "flagged")],
        F.min("first_received").alias("first_received"), F.max("last_received").alias("last_received"))


def run_to_end(query: StreamingQuery) -> None:
    """Process everything available, then stop (raises if the query failed)."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
