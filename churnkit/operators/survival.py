"""Survival curves of customer groups, with customers who have not left counted as far as they are known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.operators.profiling import long_values

EVERYONE = "all"


def survival_curves(rows: DataFrame, groups: list[str], time: str, left: str) -> DataFrame:
    """Kaplan-Meier curve of every value of each column in ``groups`` and of all rows together.

    ``time`` is how long a customer has been observed and ``left`` is 1 if the customer left then,
    0 if the observation just ended.  Rows without a time are left out; null is a value of its own.
    One row per group and time at which somebody left: ``at_risk`` (observed at least that long),
    ``left_rows``, ``survival`` and its standard error by Greenwood's formula, null once nobody is left.

    Rows are counted per group and time in the tasks that read them, so the windows only see counts.
    """
    known = rows.where(F.col(time).isNotNull()).withColumn("_everyone", F.lit(None).cast("string"))
    long = long_values(known, [*groups, "_everyone"], "string", by=[time, left])
    name = F.when(F.col("column_name") == "_everyone", EVERYONE).otherwise(F.col("column_name"))
    counts = long.groupBy(name.alias("column_name"), "value", F.col(time).alias("month")).agg(
        F.count(F.lit(1)).alias("ended"), F.count_if(F.col(left) == 1).alias("left_rows"))
    group = Window.partitionBy("column_name", "value")
    at_risk = F.sum("ended").over(group.orderBy(F.desc("month")))
    leaving = counts.withColumn("at_risk", at_risk).where("left_rows > 0")
    so_far = group.orderBy("month")
    survival = F.product(1 - F.col("left_rows") / F.col("at_risk")).over(so_far)
    spread = F.sum(F.try_divide(F.col("left_rows"), F.col("at_risk") * (F.col("at_risk") - F.col("left_rows")))).over(so_far)
    return leaving.select("column_name", "value", "month", "at_risk", "left_rows", survival.alias("survival"),
                          F.when(survival > 0, survival * F.sqrt(spread)).alias("std_error"))
