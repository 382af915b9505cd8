"""Table profiles: counts, class balance, summaries and distinct values.

Every profile is a single aggregation pass whose partial aggregates are
combined map-side, so a hot key (one age, one customer) never lands whole in
one task.  Wide results are turned into rows with ``stack`` on the one-row
aggregate, which stays lazy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.ordering import running_total


def _stack(agg_row: DataFrame, rows: list[list[Column]], names: list[str]) -> DataFrame:
    """Turn a one-row aggregate into len(rows) rows of len(names) columns."""
    args = [F.lit(len(rows))] + [c for row in rows for c in row]
    return agg_row.select(F.stack(*args).alias(*names))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per distinct value; null is its own group."""
    return df.groupBy(col).count()


def imbalance_ratio(df: DataFrame, label: str = "target") -> DataFrame:
    """n0, n1 and k = n0 div n1 (null when there is no positive row)."""
    counts = df.agg(F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1"))
    return counts.select("n0", "n1", F.when(F.col("n1") > 0, F.expr("n0 div n1")).cast("bigint").alias("k"))


def class_sizes(df: DataFrame, label: str = "target") -> tuple[int, int]:
    """(n0, n1) with one aggregation action."""
    row = imbalance_ratio(df, label).first()
    return int(row["n0"]), int(row["n1"])


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` rows in a repeatable order: every column ascending, nulls first.

    Planned as a top-k (each task keeps its own best ``n``), never a full sort.
    """
    keys = order_by if order_by is not None else df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in keys]).limit(n)


def column_profile(df: DataFrame) -> DataFrame:
    """Type, columns sharing that type and non-null count of every column, plus total rows."""
    dtypes = [f.dataType.simpleString() for f in df.schema.fields]
    per_type = {t: dtypes.count(t) for t in dtypes}
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
    rows = [[F.lit(c), F.lit(t), F.lit(per_type[t]).cast("bigint"), F.col(f"_nn{i}"), F.col("_rows")]
            for i, (c, t) in enumerate(zip(df.columns, dtypes))]
    return _stack(agg, rows, ["column_name", "dtype", "columns_of_type", "non_null", "rows"])


def _moments(c: str) -> list[Column]:
    x = F.col(c).cast("double")
    return [F.count(x), F.avg(x), F.stddev_samp(x), F.min(x), F.max(x)]


def numeric_moments(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """count, mean, sample stddev, min and max per column (and per group), one pass."""
    by = by or []
    aggs = []
    for i, c in enumerate(cols):
        for name, e in zip(("count", "mean", "stddev", "min", "max"), _moments(c)):
            aggs.append(e.alias(f"_{name}{i}"))
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    rows = [[F.lit(c)] + [F.col(f"_{name}{i}") for name in ("count", "mean", "stddev", "min", "max")]
            for i, c in enumerate(cols)]
    args = [F.lit(len(rows))] + [e for row in rows for e in row]
    names = ["column_name", "count", "mean", "stddev", "min", "max"]
    return grouped.select(*by, F.stack(*args).alias(*names))


def long_values(df: DataFrame, cols: list[str], value_type: str = "double",
                by: list[str] | None = None) -> DataFrame:
    """(column_name, value) rows, one per input row and column, nulls kept."""
    by = by or []
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value"))
                      for c in cols])
    return df.select(*by, F.inline(pairs))


def exact_quartiles(df: DataFrame, cols: list[str], percents: tuple[int, ...] = (25, 50, 75)) -> DataFrame:
    """Discrete quantiles: the smallest v with at least p% of non-null values <= v.

    Values are first counted per distinct value (map-side combine), then a
    distributed running total over the sorted distinct values finds each
    quantile; no column's values are gathered into one task.
    """
    counts = (long_values(df, cols).filter(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    cum = running_total(counts, ["column_name"], "value", "n", "cum")
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("total"))
    # The totals table has one row per column: a proven, tiny broadcast.
    joined = cum.join(F.broadcast(totals), "column_name")
    return joined.groupBy("column_name").agg(*[
        F.min(F.when(F.col("cum") * 100 >= F.col("total") * p, F.col("value"))).alias(f"p{p}")
        for p in percents])


def numeric_summary(df: DataFrame, cols: list[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """count, mean, stddev, min, p25, p50, p75 and max per numeric column, as doubles."""
    moments = numeric_moments(df, cols)
    if exact:
        quart = exact_quartiles(df, cols)
    else:
        aggs = [F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"_q{i}")
                for i, c in enumerate(cols)]
        rows = [[F.lit(c), F.col(f"_q{i}")[0], F.col(f"_q{i}")[1], F.col(f"_q{i}")[2]]
                for i, c in enumerate(cols)]
        quart = _stack(df.agg(*aggs), rows, ["column_name", "p25", "p50", "p75"])
    # Both sides have one row per column: broadcasting is size-bounded.
    out = moments.join(F.broadcast(quart), "column_name", "left")
    return out.select("column_name", "count", "mean", "stddev", F.col("min").alias("min"),
                      "p25", "p50", "p75", "max")


def distinct_values(df: DataFrame, cols: list[str], approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct non-null values per column, exact or HyperLogLog++, with the total row count."""
    if approx:
        aggs = [F.approx_count_distinct(F.col(c), rsd).alias(f"_d{i}") for i, c in enumerate(cols)]
        rows = [[F.lit(c), F.col(f"_d{i}").cast("bigint"), F.col("_rows")] for i, c in enumerate(cols)]
        return _stack(df.agg(F.count(F.lit(1)).alias("_rows"), *aggs), rows, ["column_name", "distinct_values", "rows"])
    # One narrow row per value, counted map-side; adding 0 makes -0.0 and 0.0 one value.
    fractions = {c for c, t in df.dtypes if t in ("double", "float")}
    plain = df.select(*[(F.col(c) + F.lit(0.0)).alias(c) if c in fractions else F.col(c) for c in cols])
    counts = long_values(plain, cols, "string").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    found = counts.groupBy("column_name").agg(F.count("value").alias("distinct_values"), F.sum("_n").alias("rows"))
    # An empty table has no values to count, but still a row per column.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    zero = F.lit(0).cast("bigint")
    return names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("distinct_values", zero).alias("distinct_values"), F.coalesce("rows", zero).alias("rows"))


def column_auc(df: DataFrame, cols: list[str], label: str = "target") -> DataFrame:
    """(column_name, filled_rows, auc) per numeric column: the share of pairs of a positive and a negative
    row in which the positive one has the higher value, equal values counting half.

    Nulls and NaN are left out; without pairs auc is null.  Values are counted once per
    distinct value, and a distributed running total counts the negatives below each.
    """
    values = long_values(df, cols, by=[label]).where(F.col("value").isNotNull() & ~F.isnan("value"))
    counts = values.groupBy("column_name", "value").agg(
        F.count_if(F.col(label) == 1).alias("positives"), F.count_if(F.col(label) == 0).alias("negatives"))
    upto = running_total(counts, ["column_name"], "value", "negatives", "upto")
    won = F.col("positives") * (F.col("upto") - F.col("negatives") / 2)
    found = upto.groupBy("column_name").agg(
        F.sum(F.col("positives") + F.col("negatives")).alias("filled_rows"),
        F.try_divide(F.sum(won), F.sum("positives").cast("double") * F.sum("negatives")).alias("auc"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("filled_rows", F.lit(0).cast("bigint")).alias("filled_rows"), "auc")


def rate_by_category(df: DataFrame, cols: list[str], label: str = "target") -> DataFrame:
    """Rows, positives and positive rate per categorical column and value (null is a value)."""
    long = long_values(df, cols, "string", by=[label])
    agg = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("churned"))
    return agg.withColumn("churn_rate", F.col("churned") / F.col("rows"))


def duplicate_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Ids on more than one row, with their row count and distinct versions (nulls equal).

    Repeated ids are found from the id column alone, and only their rows are
    grouped whole.  Both groupings combine map-side, so a hot id is split across tasks.
    """
    ids = (df.groupBy(F.col(id_col).alias("_id")).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1))
    repeated = df.join(ids, df[id_col].eqNullSafe(ids["_id"]), "left_semi")
    versions = repeated.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return versions.groupBy(id_col).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    The limit runs as a per-task top-k; the rank window then sees at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
