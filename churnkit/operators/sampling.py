"""Class balancing and id-keyed train/test splits.

Oversampling is a single scan: each row is repeated by a count that depends on
its class (``explode(array_repeat)``, a narrow, code-generated step), so the
input is not read twice and nothing is shuffled.  Splits hash the customer id
with a salt, so every copy of an id lands on the same side and the split does
not depend on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.operators.profiling import class_sizes


class ClassBalanceError(ValueError):
    """Raised when a class needed for balancing has no rows."""


def replicate_rows(df: DataFrame, k: int | Column) -> DataFrame:
    """Each row exactly ``k`` times in total, deterministically."""
    times = k if isinstance(k, Column) else F.lit(int(k))
    return df.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times))).drop("_copy")


def repeat_factor(n0: int, n1: int) -> int:
    """k = max(1, n0 div n1); a missing class is an error, not a silent loss of rows."""
    if n0 == 0 or n1 == 0:
        raise ClassBalanceError(f"cannot balance classes: {n0} negative and {n1} positive rows")
    return max(1, n0 // n1)


def oversample(df: DataFrame, label: str = "target", k: int | None = None) -> DataFrame:
    """Negatives once, positives ``k`` times (k from the class sizes when not given)."""
    if k is None:
        k = repeat_factor(*class_sizes(df, label))
    times = F.when(F.col(label) == 1, F.lit(k)).otherwise(F.lit(1))
    return replicate_rows(df, times)


def id_bucket(id_col: str, salt: str, buckets: int = 100) -> Column:
    """A bucket in [0, buckets) from a salted 64-bit hash of the id."""
    return F.pmod(F.xxhash64(F.lit(salt), F.col(id_col)), F.lit(buckets))


def split_side(id_col: str, train_ratio: float = 0.7, salt: str = "split-42") -> Column:
    """'train' or 'test' for an id; the share of ids on 'train' tends to ``train_ratio``."""
    cut = int(round(train_ratio * 10000))
    return F.when(id_bucket(id_col, salt, 10000) < F.lit(cut), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(df: DataFrame, id_col: str, train_ratio: float = 0.7,
                     salt: str = "split-42") -> tuple[DataFrame, DataFrame]:
    """Two DataFrames keyed by id; each side is a filter on the same scan."""
    side = split_side(id_col, train_ratio, salt)
    return df.filter(side == "train"), df.filter(side == "test")
