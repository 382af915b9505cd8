"""Pearson correlation of numeric columns and correlation-based pruning.

All column pairs are measured together in two passes (means, then sums of
centred products), instead of one job per pair.  A null reads as 0, and a constant column gives a null r rather
than a division error.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def column_pairs(cols: list[str]) -> list[tuple[str, str]]:
    """Unordered pairs of distinct columns, each named so that col_a < col_b (code points)."""
    return [tuple(sorted(p)) for p in combinations(cols, 2)]


def pairwise_correlation(df: DataFrame, cols: list[str], null_as_zero: bool = True) -> DataFrame:
    """(col_a, col_b, r) for every pair of ``cols``.

    Two passes: means, minima and maxima of every column, then sums of
    products of mean-centred values for all pairs at once.  Centring on the
    exact mean keeps the sums free of cancellation, and plain sums keep the
    wide aggregation inside generated code.  A column whose minimum equals its
    maximum is constant: its r is null.
    """
    pairs = column_pairs(cols)
    idx = {c: i for i, c in enumerate(cols)}

    def val(c: str):
        x = F.col(c).cast("double")
        return F.coalesce(x, F.lit(0.0)) if null_as_zero else x

    values = df.select(*[val(c).alias(f"_x{idx[c]}") for c in cols])
    if not null_as_zero:
        values = values.dropna()
    first = values.agg(*[e for i in range(len(cols)) for e in (
        F.avg(f"_x{i}").alias(f"_m{i}"), F.min(f"_x{i}").alias(f"_lo{i}"), F.max(f"_x{i}").alias(f"_hi{i}"))]).first()
    constant = {i for i in range(len(cols)) if first[f"_lo{i}"] is None or first[f"_lo{i}"] == first[f"_hi{i}"]}
    centred = values.select(*[(F.col(f"_x{i}") - F.lit(first[f"_m{i}"] or 0.0)).alias(f"_x{i}")
                              for i in range(len(cols))])
    aggs = [F.sum(F.col(f"_x{i}") * F.col(f"_x{i}")).alias(f"_ss{i}") for i in range(len(cols))]
    aggs += [F.sum(F.col(f"_x{idx[a]}") * F.col(f"_x{idx[b]}")).alias(f"_sp{j}") for j, (a, b) in enumerate(pairs)]
    agg = centred.agg(*aggs)
    rows = []
    for j, (a, b) in enumerate(pairs):
        ia, ib = idx[a], idx[b]
        if ia in constant or ib in constant:
            r = F.lit(None).cast("double")
        else:
            r = F.try_divide(F.col(f"_sp{j}"), F.sqrt(F.col(f"_ss{ia}") * F.col(f"_ss{ib}")))
        rows += [F.lit(a), F.lit(b), r]
    return agg.select(F.stack(F.lit(len(pairs)), *rows).alias("col_a", "col_b", "r"))


def correlated_pairs(pairs: DataFrame, threshold: float = 0.6, absolute: bool = False) -> DataFrame:
    """Pairs with r above the threshold (signed unless ``absolute``), ranked strongest first.

    The input has one row per column pair, so the ranking window is small.
    """
    strength = F.abs(F.col("r")) if absolute else F.col("r")
    hits = pairs.filter((strength > F.lit(threshold)) & ~F.isnan(strength))
    order = [strength.desc(), F.col("col_a"), F.col("col_b")]
    return hits.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def qualifies(r: float | None, threshold: float, absolute: bool) -> bool:
    return r is not None and (abs(r) if absolute else r) > threshold


def pruned_from_rows(cols: list[str], pair_rows: list, threshold: float = 0.6,
                     absolute: bool = False) -> list[str]:
    """Columns kept after dropping col_b of every qualifying pair (not greedy), in input order."""
    losers = {r["col_b"] for r in pair_rows if qualifies(r["r"], threshold, absolute)}
    return [c for c in cols if c not in losers]


def pruned_columns(cols: list[str], pairs: DataFrame, threshold: float = 0.6,
                   absolute: bool = False) -> list[str]:
    """As ``pruned_from_rows``; the pair table has one row per column pair."""
    return pruned_from_rows(cols, pairs.collect(), threshold, absolute)


def kept_columns_table(spark, kept: list[str], all_columns: list[str]) -> DataFrame:
    """(column_name, position) of kept columns; position is the index in ``all_columns``."""
    return spark.createDataFrame([(c, all_columns.index(c)) for c in kept], "column_name string, position int")
