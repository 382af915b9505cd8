"""Mix documents of many sources to target weights by repeating or thinning them.

Sizes are words.  A source's repetition rate is its target over its size; every
document is taken floor(rate) times, and once more with the rate's fraction as
probability, decided by a number drawn from its id and text.  Rows that are equal in
both are numbered and draw one by one.  Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.session import reliable_checkpoint

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 20260101
STEPS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_rates(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target, rate) from documents' (source, size); one row per source.

    Sources in code-point order, null last, take the weights in turn and share the
    size of the whole corpus.  No target exceeds ``max_repeats`` times the source's
    size; the excess goes to the other sources by weight.  That is the same as
    giving every source ``min(cap, weight * level)`` at the one level where the
    targets add up, and that level is the largest of those found by assuming that
    just the first sources, by cap over weight, are capped.  Sources without words
    get target and rate 0.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    dealt = (per_source.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
             .withColumn("cap", F.lit(float(max_repeats)) * F.col("source_size")))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = dealt.withColumn("total", F.sum("source_size").over(everything)).withColumn(
        "level", (F.col("total") - capped) / open_weight)
    target = F.least(F.col("cap"), F.col("weight") * F.max("level").over(everything))
    return levels.withColumn("target", target).select(
        "source", "source_size", "target",
        F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeats))))
        .otherwise(F.lit(0.0)).alias("rate"))


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("row_key")


def _draw(seed: int) -> Column:
    """A number from 0 to 1 that depends on seed, ``row_key`` and ``nth`` only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row_key", F.col("nth").cast("int")), 11) / F.lit(float(1 << 53))


def source_plan(sizes: DataFrame, seed: int = SEED) -> DataFrame:
    """``source_rates`` of ``document_sizes`` and the draw below which a document gets its extra copy.

    That threshold is the quantile of the source's draws, weighted by words, at the
    rate's fraction.  So a document's chance is the fraction, and the copied words
    miss the target by half a document at most, however uneven the sizes.  It is found
    from sums over ``STEPS`` ranges of draws, then among the documents of one range.
    """
    rates = reliable_checkpoint(source_rates(sizes), "rates").withColumnRenamed("source", "of_source")
    same_source = F.col("source").eqNullSafe(F.col("of_source"))
    drawn = sizes.withColumn("draw", _draw(seed)).withColumn("step", F.floor(F.col("draw") * STEPS))
    steps = drawn.groupBy("source", "step").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("step"))
    wanted = (F.col("rate") - F.floor("rate")) * F.col("source_size")
    edges = (steps.withColumn("upto", upto).join(rates, same_source).withColumn("wanted", wanted)
             .where((F.col("upto") >= F.col("wanted")) & (F.col("upto") - F.col("words") < F.col("wanted")))
             .select("of_source", F.col("step").alias("edge"), "wanted", (F.col("upto") - F.col("words")).alias("before")))
    near = drawn.join(reliable_checkpoint(edges, "edges"), same_source & (F.col("step") == F.col("edge")))
    middle = F.sum("size").over(Window.partitionBy("source").orderBy("draw")) - F.col("size") / 2
    out = F.when(F.col("before") + F.col("middle") >= F.col("wanted"), F.col("draw"))
    thresholds = near.withColumn("middle", middle).groupBy("source").agg(
        F.coalesce(F.min(out), (F.max("edge") + 1) / STEPS).alias("threshold"))
    plan = rates.join(thresholds, same_source, "left").select(
        F.col("of_source").alias("source"), "source_size", "target", "rate", F.coalesce("threshold", F.lit(0.0)).alias("threshold"))
    # Written, so that Spark knows how small the table is and need not shuffle documents by source.
    return reliable_checkpoint(plan, "mix-plan")


def copies(seed: int = SEED) -> Column:
    """How often a document is taken, given its ``row_key``, ``nth`` and its source's ``rate`` and ``threshold``."""
    return (F.floor("rate") + (_draw(seed) < F.col("threshold")).cast("int")).cast("int")


def mix_sizes(sizes: DataFrame, seed: int = SEED) -> DataFrame:
    """What the mix takes of each document of ``document_sizes``: source_size, target, copies and taken words."""
    plan = source_plan(sizes, seed).withColumnRenamed("source", "of_source")
    return (sizes.join(plan, F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("copies", copies(seed))
            .withColumn("taken", F.col("copies") * F.col("size")).drop("of_source", "threshold", "row_key", "nth"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size in words, row_key, nth) of ``docs``, written once since the plan reads it several times.

    ``nth`` counts the rows that agree in id, text and source, from 0.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _row_key())
    equal = sizes.groupBy("doc_id", "source", "size", "row_key").agg(F.count("*").cast("int").alias("rows"))
    return reliable_checkpoint(equal.withColumn("nth", F.explode(F.sequence(F.lit(0), F.col("rows") - 1))).drop("rows"), "sizes")


def _numbered(docs: DataFrame, sizes: DataFrame) -> DataFrame:
    """(row, row_key, nth) of ``docs``; only rows that repeat id and text are brought together to count them."""
    repeated = reliable_checkpoint(sizes.where("nth > 0").select("row_key").distinct(), "repeated")
    rows = docs.select(F.struct("*").alias("row"), _row_key())
    equal = Window.partitionBy("row_key", "row.source").orderBy("row_key")
    return (rows.join(repeated, "row_key", "left_anti").withColumn("nth", F.lit(0))
            .unionByName(rows.join(repeated, "row_key", "left_semi").withColumn("nth", F.row_number().over(equal) - 1)))


def mix_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mixed corpus: rows of ``docs`` (doc_id, text, source, any others), each as often as the mix takes it.

    Runs agree, whatever the partitioning.  Null texts count as empty, null is a
    source like any other, and rows that share an id or have none are drawn one by one.
    """
    sizes = document_sizes(docs)
    plan = source_plan(sizes, seed).select(F.col("source").alias("of_source"), "rate", "threshold")
    taken = _numbered(docs, sizes).join(plan, F.col("row.source").eqNullSafe(F.col("of_source")))
    repeated = taken.withColumn("copy", F.explode(F.array_repeat(F.lit(0), copies(seed))))
    return repeated.select("row.*")
