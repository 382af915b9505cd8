"""Running totals over a sorted key without funnelling a group into one task.

A window ``partitionBy(group).orderBy(key)`` puts every row of a group in a
single task.  Here the rows are range-partitioned on (group, key) instead, so
one group may span many tasks; each task computes local running sums and the
per-task totals (one row per task and group, a proven small table) supply the
offsets that are added back with a broadcast join.  The ranges are written once,
so that totals and rows agree on them whatever the optimizer reuses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.session import reliable_checkpoint


def running_total(df: DataFrame, group_cols: list[str], order_col: str, weight_col: str,
                  out_col: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = sum of ``weight_col`` over rows of the same group with key <= this key.

    ``df`` must hold one row per (group, key); aggregate first.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = reliable_checkpoint(df.repartitionByRange(n, *group_cols, order_col)
                                 .withColumn("_part", F.spark_partition_id()), "ranges")
    local_w = (Window.partitionBy("_part", *group_cols).orderBy(order_col)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("_local", F.sum(weight_col).over(local_w))
    part_totals = ranged.groupBy(*group_cols, "_part").agg(F.sum(weight_col).alias("_part_total"))
    before_w = (Window.partitionBy(*group_cols).orderBy("_part")
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = part_totals.select(*group_cols, "_part",
                                 F.coalesce(F.sum("_part_total").over(before_w), F.lit(0)).alias("_offset"))
    # At most (partitions x groups) rows: safe to broadcast whatever the data size.
    joined = local.join(F.broadcast(offsets), [*group_cols, "_part"])
    return joined.withColumn(out_col, F.col("_local") + F.col("_offset")).drop("_part", "_local", "_offset")
