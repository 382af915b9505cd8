"""Scoring with a churn model held in table form.

A model table has one row per numeric input, per category of each categorical
input, and one intercept row (term_id, term_kind, column_name, category_value,
category_index, slot, min_value, max_value, selected, coefficient).  The table
is model-sized, so it is read to the driver once and compiled into plain
column expressions:

* a check per input column (null, NaN, or a category outside the vocabulary),
* margin = intercept + sum of coefficient * scaled value over selected slots,
* probability = sigmoid(margin), prediction = 1.0 when probability > 0.5.

Scoring is therefore a projection: no shuffle, no Python, no model broadcast
beyond a few literals, and it runs at scan speed on any number of executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Term:
    kind: str
    column_name: str | None
    category_value: str | None
    slot: int | None
    min_value: float | None
    max_value: float | None
    selected: bool
    coefficient: float | None


@dataclass
class TermModel:
    """A fitted churn model: inputs, vocabularies, scaling ranges and weights."""

    terms: list[Term]

    @classmethod
    def from_table(cls, table: DataFrame) -> "TermModel":
        rows = table.orderBy("term_id").collect()
        terms = [Term(r["term_kind"], r["column_name"], r["category_value"],
                      None if r["slot"] is None else int(r["slot"]), r["min_value"], r["max_value"],
                      bool(r["selected"]), r["coefficient"]) for r in rows]
        return cls(terms)

    @property
    def feature_columns(self) -> list[str]:
        seen: list[str] = []
        for t in self.terms:
            if t.column_name is not None and t.column_name not in seen:
                seen.append(t.column_name)
        return seen

    @property
    def categorical_columns(self) -> list[str]:
        return [c for c in self.feature_columns
                if any(t.kind == "category" and t.column_name == c for t in self.terms)]

    def vocabulary(self, column: str) -> list[str]:
        """Known values of a categorical input; a null entry matches no value."""
        return [t.category_value for t in self.terms
                if t.kind == "category" and t.column_name == column and t.category_value is not None]

    @property
    def intercept(self) -> float:
        return sum(float(t.coefficient or 0.0) for t in self.terms if t.kind == "intercept")

    # Expressions ---------------------------------------------------------

    def require_inputs(self, schema: T.StructType) -> None:
        """Fail clearly when the table lacks a column the model reads."""
        missing = [c for c in self.feature_columns if c not in schema.fieldNames()]
        if missing:
            raise ValueError(f"the table lacks model inputs: {', '.join(missing)}")

    def problem_exprs(self, schema: T.StructType) -> list[tuple[str, Column, Column]]:
        """(column, problem, offending value as text) per input column; problem is null when fine."""
        self.require_inputs(schema)
        out = []
        cats = set(self.categorical_columns)
        for c in self.feature_columns:
            col = F.col(c)
            is_float = isinstance(schema[c].dataType, (T.DoubleType, T.FloatType))
            problem = F.when(col.isNull(), F.lit("null"))
            if is_float:
                problem = problem.when(F.isnan(col), F.lit("nan"))
            if c in cats:
                problem = problem.when(~col.isin(self.vocabulary(c)), F.lit("unseen"))
            value = F.when(col.isNotNull(), col.cast("string"))
            out.append((c, problem, value))
        return out

    def scorable(self, schema: T.StructType) -> Column:
        ok = F.lit(True)
        for _, problem, _ in self.problem_exprs(schema):
            ok = ok & problem.isNull()
        return ok

    def scaled_terms(self) -> list[tuple[Term, Column]]:
        """Every selected term with its value, scaled by the model's range; an unseen category is none of the known ones."""
        out = []
        for t in self.terms:
            if t.kind == "intercept" or not t.selected or t.coefficient is None:
                continue
            if t.kind == "numeric":
                x = F.col(t.column_name).cast("double")
            else:
                x = F.when(F.col(t.column_name) == F.lit(t.category_value), F.lit(1.0)).otherwise(F.lit(0.0))
            lo, hi = float(t.min_value), float(t.max_value)
            out.append((t, F.lit(0.5) if hi == lo else (x - F.lit(lo)) / F.lit(hi - lo)))
        return out

    def margin(self) -> Column:
        total = F.lit(self.intercept)
        for t, s in self.scaled_terms():
            total = total + F.lit(float(t.coefficient)) * s
        return total


def probability(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def prediction(prob: Column) -> Column:
    return F.when(prob > F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0))


def score(df: DataFrame, model: TermModel, keep_unscorable: bool = False) -> DataFrame:
    """Append scorable, margin, probability and prediction.

    Unscorable rows are dropped unless ``keep_unscorable``; then their scores are null.
    """
    ok = model.scorable(df.schema)
    flagged = df.withColumn("scorable", ok)
    if not keep_unscorable:
        flagged = flagged.filter(F.col("scorable"))
    m = F.when(F.col("scorable"), model.margin())
    out = flagged.withColumn("margin", m)
    out = out.withColumn("probability", probability(F.col("margin")))
    return out.withColumn("prediction", F.when(F.col("scorable"), prediction(F.col("probability"))))


def scoring_problems(df: DataFrame, model: TermModel, keep: list[str]) -> DataFrame:
    """One row per input row and failing column: ``keep`` columns, column_name, problem, value."""
    checks = model.problem_exprs(df.schema)
    structs = F.array(*[F.struct(F.lit(c).alias("column_name"), p.alias("problem"),
                                 F.when(p == F.lit("null"), F.lit(None).cast("string")).otherwise(v).alias("value"))
                        for c, p, v in checks])
    failing = F.filter(structs, lambda s: s["problem"].isNotNull())
    # Few rows fail: the plain check keeps the others out of the array functions.
    return (df.filter(~model.scorable(df.schema)).select(*keep, failing.alias("_bad"))
            .select(*keep, F.inline("_bad")))


def flagged_ids(scored: DataFrame, id_col: str) -> DataFrame:
    """Ids of rows predicted 1; repeated ids stay repeated."""
    return scored.filter(F.col("prediction") == F.lit(1.0)).select(id_col)
