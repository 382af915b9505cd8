"""Correlation pruning, encoding, scaling and chi-square selection reports.

``fit_features`` runs the fitting chain once: class sizes, the correlation
passes, vocabularies, slot ranges and the chi-square test.  The oversampled
rows are not cached: each pass re-reads only the columns it needs from the
Parquet scan (oversampling is a narrow step), which costs less than building
an in-memory copy of every column and puts no pressure on executor memory.
Only model-sized results come back to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from churnkit.config import DEFAULT_COLUMNS as COLS
from churnkit.operators import correlation, entropy_binning, features, sampling
from churnkit.operators.profiling import class_sizes
from churnkit.plans.snapshot_reports import categorical_inputs, holders, numeric_inputs, prepared


@dataclass
class TrainingRows:
    """Prepared rows (id carried), their oversampled form and the column roles."""

    prepared: DataFrame
    balanced: DataFrame
    numeric: list[str]
    categorical: list[str]
    k: int


def training_rows(prepared_rows: DataFrame) -> TrainingRows:
    n0, n1 = class_sizes(prepared_rows, COLS.label_col)
    k = sampling.repeat_factor(n0, n1)
    balanced = sampling.oversample(prepared_rows, COLS.label_col, k)
    return TrainingRows(prepared_rows, balanced, numeric_inputs(prepared_rows),
                        categorical_inputs(prepared_rows), k)


def rows_where(rows: TrainingRows, condition: Column) -> TrainingRows:
    """The part of training rows that meets a condition on their id; copies and class balance stay as they are."""
    return replace(rows, prepared=rows.prepared.filter(condition), balanced=rows.balanced.filter(condition))


@dataclass
class FeatureFit:
    """Columns kept after pruning; what further steps learn from the usable rows is fitted when first asked for, once."""

    rows: TrainingRows
    correlations: DataFrame
    kept: list[str]
    usable: DataFrame

    @cached_property
    def layout(self) -> features.FeatureLayout:
        """Vocabularies, slots and their ranges."""
        return features.fit_layout(self.usable, self.kept, self.rows.categorical)

    @cached_property
    def vectors(self) -> DataFrame:
        return features.feature_vectors(self.usable, self.layout, [COLS.id_col, COLS.label_col])

    @cached_property
    def scores(self) -> DataFrame:
        """Chi-square table (one row per slot)."""
        return features.chi_square_scores(self.vectors, "scaled", COLS.label_col)

    @cached_property
    def selected(self) -> list[int]:
        return features.selected_slot_ids(self.scores)

    def selected_slots(self) -> list[features.Slot]:
        return [self.layout.slots[i] for i in self.selected]

    def selected_scaled(self) -> list:
        scaled = self.layout.scaled_exprs()
        return [scaled[i] for i in self.selected]


def local_copy(df: DataFrame) -> DataFrame:
    """A model-sized result held as a local relation, so later use does not recompute its inputs."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def fit_features(rows: TrainingRows, threshold: float = 0.6, absolute: bool = False) -> FeatureFit:
    """Prune correlated columns; vocabularies, ranges and the selected slots follow from ``rows`` alone."""
    pair_rows = correlation.pairwise_correlation(rows.balanced, rows.numeric).collect()
    corr = rows.balanced.sparkSession.createDataFrame(pair_rows, "col_a string, col_b string, r double")
    kept = correlation.pruned_from_rows(rows.numeric, pair_rows, threshold, absolute)
    usable = features.usable_rows(rows.balanced, kept, rows.categorical)
    return FeatureFit(rows, corr, kept, usable)


def snapshot_training_rows(spark: SparkSession, folder: str) -> TrainingRows:
    return training_rows(prepared(spark, folder, carry_id=True))


def snapshot_features(spark: SparkSession, folder: str) -> FeatureFit:
    return fit_features(snapshot_training_rows(spark, folder))


def pairwise_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of every numeric column pair over the oversampled rows (nulls read as 0)."""
    rows = snapshot_training_rows(spark, folder)
    return local_copy(correlation.pairwise_correlation(rows.balanced, rows.numeric))


def correlated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs with signed r > 0.6, ranked strongest first."""
    return correlation.correlated_pairs(pairwise_correlation(spark, folder), 0.6)


def _pruned(spark: SparkSession, folder: str, absolute: bool) -> DataFrame:
    pairs = pairwise_correlation(spark, folder)
    numeric = numeric_inputs(prepared(spark, folder))
    kept = correlation.pruned_columns(numeric, pairs, 0.6, absolute)
    return correlation.kept_columns_table(spark, kept, holders(spark, folder).columns)


def prune_correlated(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric columns kept after dropping the later-named column of each correlated pair,
    with their 0-based position among the snapshot's columns."""
    return _pruned(spark, folder, absolute=False)


def prune_correlated_absolute(spark: SparkSession, folder: str) -> DataFrame:
    """As prune_correlated, counting strong negative correlation too."""
    return _pruned(spark, folder, absolute=True)


def string_index(spark: SparkSession, folder: str) -> DataFrame:
    """Category vocabularies ranked by frequency on the usable oversampled rows."""
    fit = snapshot_features(spark, folder)
    rows = [(c, v, n, i) for c in fit.rows.categorical
            for i, (v, n) in enumerate(zip(fit.layout.vocab[c], fit.layout.counts[c]))]
    return spark.createDataFrame(rows, "column_name string, value string, count bigint, index int")


def one_hot_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator position of every category value; the rarest value sets none."""
    return features.one_hot_layout(string_index(spark, folder))


def feature_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Slot order: kept numeric columns, then indicator blocks."""
    fit = snapshot_features(spark, folder)
    return features.layout_table(spark, fit.layout)


def minmax_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Min and max of every slot over the usable oversampled rows."""
    fit = snapshot_features(spark, folder)
    return features.ranges_table(spark, fit.layout)


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and scaled feature arrays of every usable oversampled row."""
    fit = snapshot_features(spark, folder)
    return fit.vectors


def chi_square_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square statistic, dof, p-value and rank per scaled slot; the best ten marked."""
    fit = snapshot_features(spark, folder)
    out = fit.scores
    return out


def selected_slots(spark: SparkSession, folder: str) -> DataFrame:
    """The ten chi-square slots, in slot order, with their column and category."""
    fit = snapshot_features(spark, folder)
    rows = [(s.slot, s.column_name, s.category_value, i) for i, s in enumerate(fit.selected_slots())]
    return spark.createDataFrame(rows, "slot int, column_name string, category_value string, position int")


def entropy_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Every numeric input cut into the few ranges that tell churned from other customers."""
    rows = prepared(spark, folder)
    return entropy_binning.entropy_bins(rows, numeric_inputs(rows), COLS.label_col)
