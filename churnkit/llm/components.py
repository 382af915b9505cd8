"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.session import reliable_checkpoint, temporary_checkpoint


def _lowest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of every node, or the node itself where that is smaller."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def _stars(links: DataFrame, upward: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours on its smallest one.

    The per-node minimum is pre-aggregated and joined back, so a node with
    very many neighbours never has to fit into one task.
    """
    if upward:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = sides.join(_lowest(sides), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        low = _lowest(links)
        hung = (links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                .unionByName(low.select("a", F.col("low").alias("b"))))
    return hung.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest reachable node.

    Alternates the two star operations until the links no longer change, which
    takes about as many steps as the logarithm of the longest chain.  Every step
    is written to the shared checkpoint folder, and so is the result; the steps are
    removed at the end.  Nodes are of one orderable type, links may repeat and run
    in either direction, and an empty table gives an empty result.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    with ExitStack() as steps:
        links = steps.enter_context(temporary_checkpoint(links, "links"))
        before, state = None, ()
        while state != before:
            links = steps.enter_context(temporary_checkpoint(_stars(_stars(links, upward=True), upward=False), "links"))
            before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        nodes = (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                 .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
        return reliable_checkpoint(nodes, "components")
