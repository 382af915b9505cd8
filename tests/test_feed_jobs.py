"""Streaming restarts, incremental re-runs, CSV loading and the train/score jobs."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from churnkit.operators import scoring
from churnkit.operators.scoring import TermModel
from churnkit.plans import csv_reports, feed_reports, incremental, jobs, stream_reports
from churnkit.sources import csv_lines
from churnkit.streaming import feed_stream as fs
from tests.conftest import data


def _land(table, folder, start, stop, name):
    pq.write_table(table.slice(start, stop - start), os.path.join(folder, name))


def test_stream_restart_gives_the_batch_result(spark, scratch):
    folder = data("sf0.001")
    feed_table = pq.read_table(os.path.join(folder, "score_requests.parquet"))
    feed_table = feed_table.sort_by("received_at")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    n = feed_table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    model = feed_reports.saved_model(spark, folder)
    schema = spark.read.parquet(os.path.join(folder, "score_requests.parquet")).schema
    paths = fs.StreamPaths(os.path.join(scratch, "ckpt"), os.path.join(scratch, "flagged"))
    report = fs.StreamPaths(os.path.join(scratch, "ckpt-report"), os.path.join(scratch, "report"))
    for i in (2, 0, 1):  # the newest requests land first
        _land(feed_table, landing, cuts[i], cuts[i + 1], f"feed-{i}.parquet")
        if i == 1:
            # A resent copy of an early request arrives in a late file.
            _land(feed_table, landing, 0, 5, "feed-3-resent.parquet")
        stream = fs.read_feed(spark, landing, schema, files_per_trigger=1)
        fs.run_to_end(fs.append_to_table(fs.flagged_stream(stream, model), paths, ["request_id"]))
        stream = fs.read_feed(spark, landing, schema, files_per_trigger=1)
        fs.run_to_end(fs.keep_report_updated(fs.batch_report_stream(stream, model), report))
    got = spark.read.parquet(paths.output)
    expected = (feed_reports.score_requests_scored(spark, folder).filter("prediction = 1.0")
                .select("request_id").distinct())
    assert got.count() == expected.count() == got.select("request_id").distinct().count()
    assert got.select("request_id").subtract(expected).count() == 0
    want = {tuple(r) for r in feed_reports.batch_scoring_report(spark, folder).collect()}
    assert {tuple(r) for r in fs.latest_report(spark, report.output).collect()} == want


def test_streams_read_a_table_of_part_files(spark, scratch):
    folder = data("sf0.001")
    for name in ("model_terms", "score_requests"):
        spark.read.parquet(f"{folder}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    flagged = stream_reports.stream_score_flagged_ids(spark, scratch)
    expected = feed_reports.score_requests_scored(spark, folder).filter("prediction = 1.0").select("request_id").distinct()
    assert flagged.count() == expected.count() > 0
    assert (stream_reports.stream_quarantine_requests(spark, scratch).count()
            == feed_reports.request_problems(spark, folder).count() > 0)
    want = {tuple(r) for r in feed_reports.batch_scoring_report(spark, folder).collect()}
    assert {tuple(r) for r in stream_reports.stream_batch_report(spark, scratch).collect()} == want


def test_incremental_scoring_resumes_without_gaps_or_repeats(spark, scratch):
    folder = data("sf0.001")
    feed = feed_reports.requests(spark, folder)
    model = feed_reports.saved_model(spark, folder)
    out = os.path.join(scratch, "scores")
    first = incremental.score_new_batches(spark, feed.filter(F.col("batch_id") < "20260401"), model, out)
    rest = incremental.score_new_batches(spark, feed, model, out)
    assert first and rest and not set(first) & set(rest)
    assert incremental.score_new_batches(spark, feed, model, out) == []
    got = incremental.read_scores(spark, out)
    assert got.count() == got.select("request_id").distinct().count() == feed.select("request_id").distinct().count()


def test_csv_field_counts_and_inference(spark):
    # Made-up export lines for the test: quotes, blanks, leading zeros, bad counts.
    lines = [("f1", 1, "id,name,amount,code"), ("f1", 2, '007,"Smith, J",1.5,A'), ("f1", 3, ""),
             ("f1", 4, "8,Lee,2,B"), ("f1", 5, "9,Short,3"), ("f1", 6, "10,Long,4,C,extra"),
             ("f2", 1, "id,name,amount,code"), ("f2", 2, "12345678901,,7,D")]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    bad = {(r.file_name, r.line_no): (r.problem, r.fields, r.expected)
           for r in csv_lines.bad_field_counts(df).collect()}
    assert bad == {("f1", 5): ("too_few_fields", 3, 4), ("f1", 6): ("too_many_fields", 5, 4)}
    loaded = csv_lines.load_csv_lines(df)
    assert [f.dataType.simpleString() for f in loaded.schema.fields] == ["bigint", "string", "double", "string"]
    rows = {r.id: r for r in loaded.collect()}
    assert set(rows) == {7, 8, 12345678901}
    assert rows[7].name == "Smith, J" and rows[12345678901].name is None


def test_loaded_exports_match_their_lines(spark):
    folder = data("sf0.01")
    loaded = csv_reports.load_holder_csv(spark, folder)
    names = [f.name for f in spark.read.parquet(os.path.join(folder, "holders.parquet")).schema.fields]
    assert loaded.columns == names
    lines = spark.read.parquet(os.path.join(folder, "holder_csv_lines.parquet"))
    body = lines.filter((F.col("line_no") > 1) & (F.trim("line") != "")).count()
    assert loaded.count() + csv_reports.quarantine_csv_lines(spark, folder).count() == body


def test_train_job_saves_a_stock_pipeline_that_scores_like_its_terms(spark, scratch):
    folder = data("sf0.001")
    artifacts = {r.artifact: r for r in jobs.train_churn_model(spark, folder, scratch).collect()}
    model = PipelineModel.load(artifacts["model"].path)
    terms = TermModel.from_table(spark.read.parquet(artifacts["model_terms"].path))
    holders = spark.read.parquet(os.path.join(folder, "holders.parquet"))
    rows = scoring.score(holders, terms).select(*holders.columns, F.col("prediction").alias("by_terms"))
    both = model.transform(rows)
    assert both.count() == rows.count() > 0
    assert both.filter(F.col("by_terms") != F.col("prediction")).count() == 0
    evaluation = spark.read.parquet(artifacts["holdout_evaluation"].path).first()
    assert 0.5 < evaluation.test_auc <= 1.0


def test_score_job_exports_one_headerless_file(spark, scratch):
    folder = data("sf0.001")
    artifacts = {r.artifact: r for r in jobs.train_churn_model(spark, folder, os.path.join(scratch, "m")).collect()}
    terms = TermModel.from_table(spark.read.parquet(artifacts["model_terms"].path))
    holders = spark.read.parquet(os.path.join(folder, "holders.parquet"))
    csv_in = os.path.join(scratch, "in")
    holders.write.option("header", "true").csv(csv_in)
    out = os.path.join(scratch, "out")
    quarantine = jobs.score_job(spark, artifacts["model"].path, csv_in, out)
    bad = scoring.scoring_problems(holders, terms, ["CLIENTNUM"])
    assert spark.read.parquet(quarantine).count() == bad.count() > 0
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 1
    with open(parts[0]) as fh:
        ids = [int(line) for line in fh.read().split()]
    want = scoring.flagged_ids(scoring.score(holders, terms), "CLIENTNUM").collect()
    assert sorted(ids) == sorted(r.CLIENTNUM for r in want)


def test_saved_model_table_reloads_with_identical_scores(spark):
    out = feed_reports.model_save_load(spark, data("sf0.001"))
    assert out.count() > 0
    assert out.filter(~F.col("unchanged")).count() == 0


def test_flagged_ids_export_is_one_headerless_file(spark, scratch):
    folder = data("sf0.001")
    out = os.path.join(scratch, "flagged")
    ids = feed_reports.score_flagged_ids(spark, folder, out_path=out,
                                         quarantine_path=os.path.join(scratch, "quarantine"))
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 1
    with open(parts[0]) as fh:
        first = fh.readline().strip()
    assert first.isdigit()
    assert ids.count() == feed_reports.score_requests_scored(spark, folder).filter("prediction = 1.0").count()
    assert spark.read.parquet(os.path.join(scratch, "quarantine")).count() > 0


def test_csv_lines_with_backslashes_spaces_and_codes(spark):
    # Made-up export lines.
    lines = ["client id,code,note", '1,1D,"a\\"', '2,2F,"say ""hi"", twice"', "3,,x"]
    table = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(lines)], "file_name string, line_no int, line string")
    loaded = csv_lines.load_csv_lines(table)
    assert loaded.dtypes == [("client id", "int"), ("code", "string"), ("note", "string")]
    assert sorted(tuple(r) for r in loaded.collect()) == [(1, "1D", "a\\"), (2, "2F", 'say "hi", twice'), (3, None, "x")]


def test_a_restart_in_another_time_zone_repeats_nothing(spark, scratch):
    """Requests around midnight, made up from the first ones of the feed, arrive again after the zone has changed."""
    folder = data("sf0.001")
    model = feed_reports.saved_model(spark, folder)
    rows = spark.read.parquet(f"{folder}/score_requests.parquet").limit(300)
    moved = rows.withColumn("received_at", F.timestamp_seconds(F.lit(1_780_272_000) + F.pmod("request_id", F.lit(13)) * 3600 - 21_600))
    paths = fs.StreamPaths(f"{scratch}/ckpt", f"{scratch}/requests")
    counts = []
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            moved.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
            stream = fs.read_feed(spark, f"{scratch}/landing", moved.schema)
            fs.run_to_end(fs.append_to_table(fs.batch_report_stream(stream, model), paths, ["request_id"]))
            counts.append(spark.read.parquet(paths.output).count())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert counts == [rows.select("request_id").distinct().count()] * 3
