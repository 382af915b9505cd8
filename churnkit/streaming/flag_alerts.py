"""Alerts for customers who have stayed flagged for days, from the request feed as a stream.

What a customer's flags looked like at one snapshot time is kept as one row: the last
prediction in order and the lowest one.  Rows of the same time merge by taking the latest
and the lowest again, so a micro-batch only appends what it saw: resent copies, replays after
a crash and late arrivals all merge into the same state, and nothing is read while the stream
runs.  An account with very many requests has one row for each hour.

Alerts are read off the state at any time.  One that has come due shows up without another
request of the customer, and one that a late arrival disproves is gone at the next look.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnkit.operators import scoring
from churnkit.operators.scoring import TermModel
from churnkit.streaming.feed_stream import StreamPaths, start_writing

LASTING_HOURS = 7 * 24


def flag_moments(rows: DataFrame, model: TermModel, owner: str, key: str = "request_id") -> DataFrame:
    """(owner, snapshot_at, last, lowest) of scored requests; without a scorable request the last two are null."""
    scored = scoring.score(rows, model, keep_unscorable=True)
    last = F.when(F.col("scorable"), F.struct("received_at", key, "prediction"))
    return scored.groupBy(owner, "snapshot_at").agg(F.max(last).alias("last"), F.min("prediction").alias("lowest"))


def keep_moments(stream: DataFrame, model: TermModel, owner: str, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Append the flag moments of every micro-batch to the table ``paths.output``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        flag_moments(batch, model, owner).write.mode("append").parquet(paths.output)

    return start_writing(stream, paths, write, available_now)


def lasting_flags(moments: DataFrame, owner: str, hours: int = LASTING_HOURS) -> DataFrame:
    """One row per unbroken run of flags that lasts at least ``hours``: flagged_since, alert_at and cleared_at.

    Requests are ordered by snapshot_at, received_at and id.  A run ends with the customer's next
    unflagged request; without one ``cleared_at`` is null and the run lasts until the latest
    snapshot of any row.
    """
    latest = moments.agg(F.max("snapshot_at").alias("latest"))
    merged = moments.groupBy(owner, "snapshot_at").agg(F.max("last").alias("last"), F.min("lowest").alias("lowest")).where("lowest IS NOT NULL")
    order = Window.partitionBy(owner).orderBy("snapshot_at")
    before = F.lag("last.prediction").over(order)
    starts = (F.col("last.prediction") == 1.0) & ((F.col("lowest") == 0.0) | before.isNull() | (before == 0.0))
    cleared = F.min(F.when(F.col("lowest") == 0.0, F.col("snapshot_at"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    runs = merged.select(owner, F.col("snapshot_at").alias("flagged_since"), starts.alias("starts"), cleared.alias("cleared_at")).where("starts")
    due = F.col("flagged_since") + F.make_dt_interval(hours=F.lit(hours))
    # ``latest`` is a single row.
    return (runs.withColumn("alert_at", due).join(F.broadcast(latest), F.coalesce("cleared_at", "latest") >= F.col("alert_at"))
            .select(owner, "flagged_since", "alert_at", "cleared_at"))
