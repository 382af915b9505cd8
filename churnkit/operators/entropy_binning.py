"""Cutting numeric columns into the few ranges that tell two classes apart.

Every range is cut where the classes' entropy falls most, as long as the gain pays for
describing the cut (the minimum description length rule of Fayyad and Irani).  All columns
and ranges are cut at once, level by level.  Rows are counted once per distinct value; one
running total gives the counts on both sides of every possible cut, so a level is a single
small grouping of the values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.ordering import running_total
from churnkit.operators.profiling import long_values
from churnkit.session import reliable_checkpoint

GAIN_DECIMALS = 12  # gains that differ by rounding only are ties


def _entropy(positives: Column, rows: Column) -> Column:
    def part(share: Column) -> Column:
        return F.when(share > 0, -share * F.log2(share)).otherwise(F.lit(0.0))

    return part(positives / rows) + part(1 - positives / rows)


def _classes(positives: Column, rows: Column) -> Column:
    return F.when((positives > 0) & (positives < rows), 2).otherwise(1)


def _best_cuts(values: DataFrame, ranges: DataFrame) -> DataFrame:
    """(column_name, lower, cut, ...) for each range that a cut pays for.

    A range holds the values above ``lower`` up to ``upper``, ``rows`` rows and ``positives`` of the
    second class, with ``rows_below`` and ``positives_below`` in front of it.
    """
    # Counts so far place a value in its range; the range's last value cannot be a cut.
    inside = ((values.column_name == ranges.column_name) & (F.col("upto") > F.col("rows_below"))
              & (F.col("upto") < F.col("rows_below") + F.col("rows")))
    n, p = F.col("rows"), F.col("positives")
    n1, p1 = F.col("upto") - F.col("rows_below"), F.col("positives_upto") - F.col("positives_below")
    n2, p2 = n - n1, p - p1
    h, h1, h2 = _entropy(p, n), _entropy(p1, n1), _entropy(p2, n2)
    k, k1, k2 = _classes(p, n), _classes(p1, n1), _classes(p2, n2)
    price = (F.log2(n - 1) + F.log2(F.pow(F.lit(3.0), k) - 2) - k * h + k1 * h1 + k2 * h2) / n
    gain = F.round(h - (n1 * h1 + n2 * h2) / n, GAIN_DECIMALS)
    best = F.max(F.struct(gain.alias("gain"), (-F.col("value")).alias("minus_cut"), price.alias("price"), n1.alias("n1"), p1.alias("p1")))
    state = ["lower", "upper", "rows", "positives", "rows_below", "positives_below"]
    cuts = values.join(ranges, inside).groupBy(ranges.column_name, *state).agg(best.alias("best"))
    return cuts.where("best.gain > best.price").withColumn("cut", -F.col("best.minus_cut"))


def _halves(cuts: DataFrame) -> DataFrame:
    left = cuts.select("column_name", "lower", F.col("cut").alias("upper"), F.col("best.n1").alias("rows"),
                       F.col("best.p1").alias("positives"), "rows_below", "positives_below")
    right = cuts.select("column_name", F.col("cut").alias("lower"), "upper", (F.col("rows") - F.col("best.n1")).alias("rows"),
                        (F.col("positives") - F.col("best.p1")).alias("positives"), (F.col("rows_below") + F.col("best.n1")).alias("rows_below"),
                        (F.col("positives_below") + F.col("best.p1")).alias("positives_below"))
    return left.unionByName(right)


def entropy_bins(df: DataFrame, cols: list[str], label: str = "target") -> DataFrame:
    """(column_name, bin, lower, upper, rows, churned) of every numeric column; ``label`` is 0 or 1.

    Bins count from 1 and hold the values above ``lower`` up to ``upper``; the outer limits are null.
    Null and NaN values, if there are any, are bin 0.  Of equally good cuts the lowest one is made.
    """
    counts = reliable_checkpoint(long_values(df, cols, by=[label]).groupBy(
        "column_name", F.when(~F.isnan("value"), F.col("value") + F.lit(0.0)).alias("value")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(label).cast("long").alias("p")), "value-counts")
    filled = counts.where("value IS NOT NULL")
    both = running_total(filled, ["column_name"], "value", "n", "upto")
    values = reliable_checkpoint(running_total(both, ["column_name"], "value", "p", "positives_upto"), "values")
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("double")
    ranges = reliable_checkpoint(filled.groupBy("column_name").agg(F.sum("n").alias("rows"), F.sum("p").alias("positives")).select(
        "column_name", none.alias("lower"), none.alias("upper"), "rows", "positives", zero.alias("rows_below"), zero.alias("positives_below")), "ranges")
    missing = counts.where("value IS NULL").select("column_name", F.lit(0).alias("bin"), none.alias("lower"), none.alias("upper"),
                                                   F.col("n").alias("rows"), F.col("p").alias("churned"))
    done = ranges.limit(0)
    while not ranges.isEmpty():
        cuts = reliable_checkpoint(_best_cuts(values, ranges), "cuts")
        done = done.unionByName(ranges.join(cuts.select("column_name", "rows_below"), ["column_name", "rows_below"], "left_anti"))
        ranges = reliable_checkpoint(_halves(cuts), "ranges")
    order = Window.partitionBy("column_name").orderBy("rows_below")
    return done.select("column_name", F.row_number().over(order).alias("bin"), "lower", "upper", "rows",
                       F.col("positives").alias("churned")).unionByName(missing)
