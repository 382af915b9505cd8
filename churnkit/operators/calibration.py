"""Turning scores into observed rates by isotonic regression.

The rates are the step function that never falls with the score and comes closest to the
outcomes.  Pooling neighbours that are out of order may be done in any order, so each task
pools the scores of its own range and only the pooled blocks are pooled once more.  With 0/1
outcomes, n rows leave at most about n^(2/3) blocks, since their rates all differ.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.ordering import running_total
from churnkit.session import reliable_checkpoint

_BLOCK = pa.schema([("low", pa.float64()), ("rows", pa.int64()), ("positives", pa.int64())])
BROADCAST_STEPS = 1_000_000


def _pool(batches):
    """Join neighbours whose rate does not rise; rows come in order of ``low``."""
    blocks: list[list] = []
    for batch in batches:
        for low, rows, positives in zip(*(c.to_pylist() for c in batch.columns)):
            while blocks and blocks[-1][2] * rows >= positives * blocks[-1][1]:
                low, before, above = blocks.pop()
                rows, positives = rows + before, positives + above
            blocks.append([low, rows, positives])
    for start in range(0, len(blocks), 10_000):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*blocks[start:start + 10_000]), _BLOCK)], schema=_BLOCK)


def isotonic_steps(scored: DataFrame, score: str, label: str) -> DataFrame:
    """(low, rows, positives, rate) of each step; a step reaches from ``low`` to the next one's.

    ``label`` is 0 or 1; rows with a null or NaN score are left out.
    """
    levels = (scored.where(F.col(score).isNotNull() & ~F.isnan(score)).groupBy(F.col(score).alias("low"))
              .agg(F.count(F.lit(1)).alias("rows"), F.sum(label).cast("long").alias("positives")))
    kind = "low double, rows long, positives long"
    parts = levels.repartitionByRange("low").sortWithinPartitions("low").mapInArrow(_pool, kind)
    steps = parts.repartition(1).sortWithinPartitions("low").mapInArrow(_pool, kind)
    return reliable_checkpoint(steps.withColumn("rate", F.col("positives") / F.col("rows")), "isotonic-steps")


def _ranked_steps(rows: DataFrame, steps: DataFrame, score: str, out: str) -> DataFrame:
    """The rate of every row by running counts: no side of the join has to fit into memory."""
    starts = steps.select(F.col("low").alias("_at"), F.lit(1).alias("_starts"))
    places = starts.unionByName(rows.select(F.col(score).alias("_at"), F.lit(0).alias("_starts"))).groupBy("_at").agg(F.sum("_starts").alias("_starts"))
    placed = running_total(places, [], "_at", "_starts", "_step").select("_at", F.greatest("_step", F.lit(1)).alias("_step"))
    rates = running_total(steps.withColumn("_one", F.lit(1)), [], "low", "_one", "_step").select("_step", F.col("rate").alias(out))
    found = placed.join(rates, "_step", "left").drop("_step")
    return rows.join(found, rows[score] == found["_at"], "left").drop("_at")


def apply_steps(rows: DataFrame, steps: DataFrame, score: str, out: str, broadcast_steps: int = BROADCAST_STEPS) -> DataFrame:
    """Add ``out``: the rate of the last step that starts at or below the row's score, else of the first one.

    Null if there is no step or no score.  Up to ``broadcast_steps`` steps (16 bytes each) are
    sent to every task; more are joined.
    """
    if steps.count() > broadcast_steps:
        return _ranked_steps(rows, steps, score, out)
    table = steps.select("low", "rate").orderBy("low").toArrow()
    sent = rows.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in ("low", "rate")])

    def rate(scores: pa.Array) -> pa.Array:
        low, rates = sent.value
        missing = np.asarray(scores.is_null())
        if not len(low):
            return pa.nulls(len(scores), pa.float64())
        place = np.searchsorted(low, scores.fill_null(0.0).to_numpy(zero_copy_only=False), "right") - 1
        return pa.array(rates[np.maximum(place, 0)], mask=missing)

    return rows.withColumn(out, F.arrow_udf(rate, "double")(F.col(score)))
