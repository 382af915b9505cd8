"""Shards of near-equal bytes through a fixed set of virtual slots.

Documents hash into ``SLOTS`` slots by id and text and stay there.  A small versioned table
maps slots to shards; rebalancing edits that table and so moves whole slots,
never single documents.  Documents are only handled with SQL functions; what the
driver sees is the slot table, whose length is fixed.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096
TOLERANCE = 0.02
MAP_SCHEMA = "version int, slot int, shard int, bytes long, rows long"


def slot_of(doc_id: Column, text: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a document; with the text, rows that share an id or have none still spread over all slots."""
    return F.pmod(F.xxhash64(doc_id, text), F.lit(slots)).cast("int")


def stored_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def slot_sizes(sized: DataFrame) -> list[tuple[int, int, int]]:
    """(slot, bytes, rows) of every slot in use, from documents' (slot, size); at most one entry per slot."""
    totals = sized.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    return [(r["slot"], r["bytes"], r["rows"]) for r in totals.collect()]


def first_map(spark: SparkSession, sizes: list[tuple[int, int, int]], shards: int) -> DataFrame:
    """Version 1 of the slot map: the largest slot first, each to the shard with the fewest bytes so far."""
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for slot, size, rows in sorted(sizes, key=lambda s: (-s[1], s[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed.append((1, slot, shard, size, rows))
    return spark.createDataFrame(placed, MAP_SCHEMA)


def rebalanced_map(current: DataFrame, sizes: list[tuple[int, int, int]], shards: int,
                   tolerance: float = TOLERANCE) -> DataFrame:
    """The next version of a slot map for new sizes or another number of shards, moving few slots.

    Slots of shards that no longer exist, and slots new to the map, go to the
    emptiest shards.  Then shards above the mean hand their largest slots to the
    emptiest shard, without crossing the mean, until all are within ``tolerance`` of
    it or no slot fits.  So a new shard takes slots and the others take none.
    """
    old = {r["slot"]: (r["version"], r["shard"]) for r in current.select("version", "slot", "shard").collect()}
    version = max((v for v, _ in old.values()), default=0) + 1
    held: list[dict[int, int]] = [{} for _ in range(shards)]
    homeless = []
    for slot, size, _ in sizes:
        shard = old.get(slot, (0, shards))[1]
        (held[shard].__setitem__(slot, size) if shard < shards else homeless.append((size, slot)))
    loads = [sum(h.values()) for h in held]
    for size, slot in sorted(homeless, reverse=True):
        low = loads.index(min(loads))
        held[low][slot] = size
        loads[low] += size
    mean = sum(loads) / shards
    while min(loads) < mean * (1 - tolerance) or max(loads) > mean * (1 + tolerance):
        low = loads.index(min(loads))
        fitting = ((size, slot, high) for high, slots in enumerate(held) for slot, size in slots.items()
                   if 0 < size <= min(loads[high] - mean, mean - loads[low]))
        size, slot, high = max(fitting, default=(0, 0, 0))
        if not size:
            break
        held[low][slot] = held[high].pop(slot)
        loads[high], loads[low] = loads[high] - size, loads[low] + size
    where = {slot: shard for shard, slots in enumerate(held) for slot in slots}
    return current.sparkSession.createDataFrame(
        [(version, slot, where[slot], size, rows) for slot, size, rows in sizes], MAP_SCHEMA)


def store_map(slot_map: DataFrame, folder: str) -> str:
    """Add a version of the slot map to ``folder`` (one file; versions are never changed) and return its path."""
    version = slot_map.agg(F.max("version")).first()[0] or 0
    path = f"{folder.rstrip('/')}/version={version}"
    slot_map.drop("version").coalesce(1).write.parquet(path)
    return path


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """A stored version of the slot map, the newest by default."""
    versions = spark.read.schema(MAP_SCHEMA).parquet(folder)
    wanted = version if version is not None else versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(wanted)).select("version", "slot", "shard", "bytes", "rows")


def place(sized: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add ``shard`` to rows with a ``slot``; the map has at most one row per slot and is sent to every task."""
    return sized.join(F.broadcast(slot_map.select("slot", "shard")), "slot")


def number_rows(placed: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position``: the row's place within its shard, without gaps from 0.

    Rows are numbered within their slot, so that no task holds a whole shard, and
    start where the shard's earlier slots end.
    """
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    starts = slot_map.select("slot", F.coalesce(before, F.lit(0)).alias("slot_start"))
    within = F.row_number().over(Window.partitionBy("slot").orderBy(*order)) - 1
    return (placed.withColumn("position", within).join(F.broadcast(starts), "slot")
            .withColumn("position", (F.col("position") + F.col("slot_start")).cast("long")).drop("slot_start"))


def shard_documents(docs: DataFrame, shards: int, map_folder: str) -> DataFrame:
    """Rows of ``docs`` (doc_id, text, any others) with their ``shard``; stores the slot map in ``map_folder``.

    Null texts count as empty, and rows that repeat id and text share a slot.  Of columns called ``shard``, the new one is returned.
    """
    spark = docs.sparkSession
    slot = slot_of(F.col("doc_id"), F.col("text")).alias("slot")
    sized = docs.select(slot, stored_bytes(F.col("text")).alias("size"))
    store_map(first_map(spark, slot_sizes(sized), shards), map_folder)
    rows = docs.select(F.struct("*").alias("row"), slot)
    others = [F.col(f"row.`{c}`") for c in docs.columns if c != "shard"]
    return place(rows, load_map(spark, map_folder)).select(*others, "shard")
