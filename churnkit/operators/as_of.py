"""What was known about a customer at some moment, and what came next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def between_changes(rows: DataFrame, changes: DataFrame, key: str, at: str, changed_at: str, value: str) -> DataFrame:
    """Add the last change at or before ``at`` and the first one after it, to rows that have one after it.

    ``changes`` has ``key``, ``changed_at`` and ``value``; rows equal in the first two are copies.
    The new columns are ``last_time``, ``last_<value>`` (null before the first change), ``next_time``
    and ``next_<value>``.

    Every change is first given the one before it, so a row meets exactly one span of its key.
    The join has no order to keep: a key with very many rows is split over tasks like any other
    skewed join, and only the few changes of that key are repeated.
    """
    once = changes.dropDuplicates([key, changed_at])
    order = Window.partitionBy(key).orderBy(changed_at)
    spans = once.select(F.col(key).alias("_key"), F.lag(changed_at).over(order).alias("last_time"), F.lag(value).over(order).alias(f"last_{value}"),
                        F.col(changed_at).alias("next_time"), F.col(value).alias(f"next_{value}"))
    inside = (F.col("next_time") > F.col(at)) & (F.col("last_time").isNull() | (F.col("last_time") <= F.col(at)))
    return rows.join(spans, (rows[key] == spans["_key"]) & inside).drop("_key")
