"""Feature encoding fitted with DataFrame aggregations.

A categorical column's vocabulary is ranked by descending frequency (ties by
value), one-hot encoded with the rarest value dropped, numeric columns are
appended in front, and every slot is min-max scaled.  Fitting is three
aggregations (category counts, slot ranges, class sizes) whose results are
model-sized; applying the fit is a projection of plain column expressions, so
encoding and scaling run inside whole-stage code generation.

The chi-square selector treats every distinct scaled value of a slot as a
category.  It is computed with ``posexplode`` and two groupings (cells, then
slots), which stays exact where MLlib's selector refuses features with more
than 10,000 distinct values.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.functions.stats import chi2_upper_tail
from churnkit.operators.profiling import long_values


@dataclass(frozen=True)
class Slot:
    slot: int
    column_name: str
    category_value: str | None
    kind: str  # 'numeric' or 'category'

    @property
    def term(self) -> str:
        return self.column_name if self.kind == "numeric" else f"{self.column_name}={self.category_value}"


@dataclass
class FeatureLayout:
    """Everything learned by the encoding and scaling steps."""

    numeric: list[str]
    categorical: list[str]
    vocab: dict[str, list[str]]
    counts: dict[str, list[int]]
    slots: list[Slot]
    mins: list[float] = field(default_factory=list)
    maxs: list[float] = field(default_factory=list)

    def raw_exprs(self) -> list[Column]:
        out = []
        for s in self.slots:
            if s.kind == "numeric":
                out.append(F.col(s.column_name).cast("double"))
            else:
                out.append(F.when(F.col(s.column_name) == F.lit(s.category_value), F.lit(1.0))
                           .otherwise(F.lit(0.0)))
        return out

    def scaled_exprs(self) -> list[Column]:
        out = []
        for x, lo, hi in zip(self.raw_exprs(), self.mins, self.maxs):
            out.append(F.lit(0.5) if hi == lo else (x - F.lit(lo)) / F.lit(hi - lo))
        return out


def usable_rows(df: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Rows the encoder can fit on: no null or NaN numeric input, no null category."""
    cond = F.lit(True)
    for c in numeric:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    for c in categorical:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def string_index(df: DataFrame, categorical: list[str]) -> DataFrame:
    """(column_name, value, count, index): index is the rank by count desc, then value."""
    counts = (long_values(df, categorical, "string")
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))
    # One row per vocabulary entry: the window sees model-sized data.
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value"))
    return counts.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


def one_hot_layout(index: DataFrame) -> DataFrame:
    """(column_name, value, index, position, width); the last index sets no position."""
    w = Window.partitionBy("column_name")
    n = F.max("index").over(w) + 1
    return (index.withColumn("_n", n)
            .filter(F.col("_n") > 1)
            .select("column_name", "value", "index",
                    F.when(F.col("index") < F.col("_n") - 1, F.col("index")).cast("int").alias("position"),
                    (F.col("_n") - 1).cast("int").alias("width")))


def build_layout(index_rows: list, numeric: list[str], categorical: list[str]) -> FeatureLayout:
    """Slots: numeric columns first, then each categorical column's indicator block."""
    vocab: dict[str, list[str]] = {c: [] for c in categorical}
    counts: dict[str, list[int]] = {c: [] for c in categorical}
    for r in sorted(index_rows, key=lambda r: (r["column_name"], r["index"])):
        vocab[r["column_name"]].append(r["value"])
        counts[r["column_name"]].append(int(r["count"]))
    slots = [Slot(i, c, None, "numeric") for i, c in enumerate(numeric)]
    for c in categorical:
        for v in vocab[c][:-1]:
            slots.append(Slot(len(slots), c, v, "category"))
    encoded = [c for c in categorical if len(vocab[c]) > 1]
    return FeatureLayout(numeric, encoded, vocab, counts, slots)


def fit_ranges(df: DataFrame, layout: FeatureLayout) -> FeatureLayout:
    """Learn each slot's min and max in one aggregation."""
    raw = layout.raw_exprs()
    aggs = [F.min(x).alias(f"_lo{i}") for i, x in enumerate(raw)] + \
           [F.max(x).alias(f"_hi{i}") for i, x in enumerate(raw)]
    row = df.agg(*aggs).first()
    layout.mins = [float(row[f"_lo{i}"]) for i in range(len(raw))]
    layout.maxs = [float(row[f"_hi{i}"]) for i in range(len(raw))]
    return layout


def fit_layout(df: DataFrame, numeric: list[str], categorical: list[str]) -> FeatureLayout:
    """Fit vocabularies and ranges on usable rows of ``df`` (filter them first)."""
    rows = string_index(df, categorical).collect() if categorical else []
    return fit_ranges(df, build_layout(rows, numeric, categorical))


def layout_table(spark: SparkSession, layout: FeatureLayout) -> DataFrame:
    rows = [(s.slot, s.column_name, s.category_value, s.kind) for s in layout.slots]
    return spark.createDataFrame(rows, "slot int, column_name string, category_value string, kind string")


def ranges_table(spark: SparkSession, layout: FeatureLayout) -> DataFrame:
    rows = [(s.slot, lo, hi) for s, lo, hi in zip(layout.slots, layout.mins, layout.maxs)]
    return spark.createDataFrame(rows, "slot int, min_value double, max_value double")


def feature_vectors(df: DataFrame, layout: FeatureLayout, keep: list[str]) -> DataFrame:
    """``keep`` columns plus raw ``features`` and min-max ``scaled`` arrays in slot order."""
    return df.select(*keep, F.array(*layout.raw_exprs()).alias("features"),
                     F.array(*layout.scaled_exprs()).alias("scaled"))


def chi_square_scores(df: DataFrame, vector_col: str, label: str = "target", k: int = 10,
                      bins: int | None = None) -> DataFrame:
    """Per slot: chi-square statistic, degrees of freedom, p-value, rank and whether kept.

    Every distinct value of a slot is a category.  With ``bins``, scaled values
    are first cut into that many equal-width bins, so a near-unique
    continuous slot no longer scores the maximum statistic by construction.  With q the positive rate,
    the statistic of a slot is the sum over its values of (p - n q)^2 / (n q (1 - q)),
    n rows and p positives having that value, which equals the usual sum over
    both classes of (observed - expected)^2 / expected.
    """
    totals = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label)).alias("p")).first()
    big_n, big_p = int(totals["n"]), int(totals["p"] or 0)
    q = big_p / big_n if big_n else 0.0
    exploded = df.select(F.col(label).alias("_y"), F.posexplode(F.col(vector_col)).alias("slot", "value"))
    if bins:
        exploded = exploded.withColumn("value", F.least(F.floor(F.col("value") * bins), F.lit(bins - 1)))
    # Most of an indicator is zeros: what is no other value of a slot must be a zero, so zeros are never grouped.
    cells = (exploded.filter(~F.col("value").eqNullSafe(F.lit(0.0))).groupBy("slot", "value")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("_y").alias("p")))
    denom = F.col("n") * F.lit(q * (1.0 - q))
    term = F.try_divide(F.pow(F.col("p") - F.col("n") * F.lit(q), 2), denom)
    per_slot = cells.groupBy("slot").agg(
        F.coalesce(F.sum(term), F.lit(0.0)).alias("statistic"),
        F.count(F.lit(1)).alias("values"), F.sum("n").alias("n"), F.sum("p").alias("p"))
    # One row per feature slot comes back: the zeros, the tail probabilities and the
    # ranking are computed on that model-sized table.
    found = {int(r["slot"]): r for r in per_slot.collect()}
    first = df.select(F.size(vector_col)).first()
    slots = []
    for slot in range(first[0] if first else 0):
        stat, values, n, p = found[slot][1:] if slot in found else (0.0, 0, 0, 0)
        zeros = big_n - n
        if zeros and 0.0 < q < 1.0:
            stat += (big_p - p - zeros * q) ** 2 / (zeros * q * (1.0 - q))
        slots.append((slot, float(stat), int(values + (zeros > 0) - 1)))
    with_p = [(slot, stat, dof, chi2_upper_tail(stat, dof)) for slot, stat, dof in slots]
    ranked = sorted(with_p, key=lambda t: (t[3], t[0]))
    rows = [(slot, stat, dof, p, rank, rank <= k) for rank, (slot, stat, dof, p) in enumerate(ranked, start=1)]
    schema = "slot int, statistic double, dof bigint, p_value double, rank int, selected boolean"
    return df.sparkSession.createDataFrame(rows, schema)


def selected_slot_ids(scores: DataFrame) -> list[int]:
    """Kept slots in ascending order (model-sized)."""
    return sorted(int(r["slot"]) for r in scores.filter("selected").select("slot").collect())
