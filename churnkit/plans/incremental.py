"""Batch scoring of newly landed request batches, safe to re-run.

The scores table is partitioned by batch_id.  A run lists the batch folders
already committed (file-system metadata only, one name per batch), scores only
the rows of other batches and writes them with dynamic partition overwrite:
each batch folder is committed by one rename, so a run stopped midway leaves
complete batches or none, and the next run re-scores exactly the missing ones.
Dynamic overwrite replaces only the partitions being written, which do not
exist yet, so nothing already committed is touched.  Rows are scored as they are
read, so only ids and scores are shuffled: once to remove copies, and once to
rebalance them by batch before the write, so each batch lands in a few files of
reasonable size while AQE still splits an oversized batch.
"""

from __future__ import annotations

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from churnkit.operators import feed, scoring
from churnkit.operators.scoring import TermModel
from churnkit.plans.feed_reports import requests, saved_model
from churnkit.session import fresh_dir

SCORES_SCHEMA = ("request_id bigint, CLIENTNUM bigint, scorable boolean, margin double, "
                 "probability double, prediction double, batch_id string")


def committed_batches(spark: SparkSession, out_path: str) -> list[str]:
    """Batch ids whose folder ``batch_id=<id>`` exists below ``out_path``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(out_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory()]
    return [unquote(n.split("=", 1)[1]) for n in names if n.startswith("batch_id=")]


def read_scores(spark: SparkSession, out_path: str) -> DataFrame:
    return (spark.read.schema(SCORES_SCHEMA).option("basePath", out_path).parquet(out_path)
            .select("request_id", "batch_id", "CLIENTNUM", "scorable", "margin", "probability", "prediction"))


def without_batches(feed_rows: DataFrame, done: list[str]) -> DataFrame:
    """The rows of batches not in ``done``.

    As an Arrow table the names have a known size, so Spark sends them to the tasks while they are few.
    """
    if not done:
        return feed_rows
    names = feed_rows.sparkSession.createDataFrame(pa.table({"batch_id": done}))
    return feed_rows.join(names, "batch_id", "left_anti")


def score_new_batches(spark: SparkSession, feed_rows: DataFrame, model: TermModel, out_path: str) -> list[str]:
    """Score and append every batch not yet in ``out_path``; returns the batch ids written."""
    fresh = without_batches(feed_rows, committed_batches(spark, out_path))
    new_ids = [r["batch_id"] for r in fresh.select("batch_id").distinct().collect()]
    if not new_ids:
        return []
    scored = scoring.score(fresh.where("batch_id IS NOT NULL"), model, keep_unscorable=True)
    out = feed.dedupe_requests(scored.select("request_id", "CLIENTNUM", "scorable", "margin", "probability", "prediction", "batch_id"))
    (out.hint("rebalance", "batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(out_path))
    return new_ids


def score_feed_incremental(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Score every batch not yet in the scores table; a run with the same ``out_path`` only adds new batches."""
    out = out_path or fresh_dir(spark, "feed-scores")
    model, feed_rows = saved_model(spark, folder), requests(spark, folder)
    score_new_batches(spark, feed_rows, model, out)
    return read_scores(spark, out)
