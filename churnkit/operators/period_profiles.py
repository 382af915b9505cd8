"""Profiles of a feed by day, week and month from small stored daily profiles.

A day is stored once it has been read: counts, sums and limits of every column, a quantile
sketch of its values and a sketch of the customers.  All of these can be merged, so longer
periods are made from the stored days and no request is ever read twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.times import utc_date
from churnkit.sources.tables import publish_version, read_versions

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
QUANTILE_K = 1024  # ranks within about 0.3%
CUSTOMER_K = 14  # counts within about 0.8%


def _day_start(day: Column) -> Column:
    """The first moment of a UTC day, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86400)


def daily_profiles(feed: DataFrame, columns: list[str], key: str, owner: str, time: str) -> DataFrame:
    """One row per UTC day and column, and one without a column that holds the day's requests and customers."""
    once = feed.select(key, owner, utc_date(F.col(time)).alias("day"), *[F.col(c).cast("double").alias(c) for c in columns]).dropDuplicates([key])
    filled = {c: F.when(~F.isnan(c), F.col(c)) for c in columns}
    parts = [F.struct(F.lit(c).alias("column_name"), F.count(v).alias("filled"), F.sum(v).alias("total"), F.min(v).alias("low"),
                      F.max(v).alias("high"), F.when(F.count(v) > 0, F.kll_sketch_agg_double(v, QUANTILE_K)).alias("ranks")).alias(f"_{i}")
             for i, (c, v) in enumerate(filled.items())]
    days = once.groupBy("day").agg(F.count(F.lit(1)).alias("requests"), F.hll_sketch_agg(owner, CUSTOMER_K).alias("customers"), *parts)
    columnless = F.struct(*[F.lit(None).cast(t).alias(n) for n, t in (
        ("column_name", "string"), ("filled", "long"), ("total", "double"), ("low", "double"), ("high", "double"), ("ranks", "binary"))])
    rows = days.select("day", "requests", "customers", F.inline(F.array(columnless, *[F.col(f"_{i}") for i in range(len(parts))])))
    whole = F.col("column_name").isNull()
    return rows.withColumns({c: F.when(whole, F.col(c)) for c in ("requests", "customers")})


def add_new_days(feed: DataFrame, root: str, columns: list[str], key: str = "request_id", owner: str = "CLIENTNUM",
                 time: str = "received_at", before: str | None = None) -> DataFrame:
    """Store the profiles of all days after the last stored one and return the stored table.

    The filter on ``time`` reaches the scan, so earlier requests are not read.  ``before`` (a date)
    leaves days that are not over yet to the next run.  A run that stops midway stores nothing.
    """
    spark = feed.sparkSession
    stored = read_versions(spark, root)
    last = stored.agg(F.max("day")).first()[0] if stored is not None else None
    new = feed
    if last is not None:
        new = new.where(F.col(time) >= _day_start(F.date_add(F.lit(last), 1)))
    if before is not None:
        new = new.where(F.col(time) < _day_start(F.lit(before).cast("date")))
    publish_version(daily_profiles(new, columns, key, owner, time), root)
    return read_versions(spark, root)


def period_profiles(days: DataFrame) -> DataFrame:
    """Profiles of every column by day, week (from Monday) and month, from stored days alone.

    Quantiles are values of the column whose rank is within 1% of the one asked for; distinct
    customers are within 5%.  All else is exact.  Columns without a value have nulls.
    """
    periods = F.array(*[F.struct(F.lit(p).alias("period"), first.cast("date").alias("first_day")) for p, first in (
        ("day", F.col("day")), ("week", F.trunc("day", "week")), ("month", F.trunc("day", "month")))])
    dealt = days.select("*", F.inline(periods))
    whole = dealt.where("column_name IS NULL").groupBy("period", "first_day").agg(
        F.sum("requests").alias("requests"), F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"))
    ranks = F.kll_merge_agg_double("ranks")
    merged = dealt.where("column_name IS NOT NULL").groupBy("period", "first_day", "column_name").agg(
        F.sum("filled").alias("filled"), F.sum("total").alias("total"), F.min("low").alias("min"), F.max("high").alias("max"), ranks.alias("ranks"))
    quantiles = [F.when(F.col("filled") > 0, F.kll_sketch_get_quantile_double("ranks", F.lit(q))).alias(name) for name, q in QUANTILES.items()]
    return merged.join(whole, ["period", "first_day"]).select(
        "period", "first_day", "column_name", "requests", "filled", F.try_divide("total", "filled").alias("mean"), "min", "max", *quantiles, "customers")
