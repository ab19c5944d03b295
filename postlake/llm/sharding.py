"""Sharding over fixed virtual slots.

Documents hash into a fixed number of slots, and a small versioned map says
which shard holds a slot.  Balancing and growing edit that map; documents never
hash anew, so only the documents of the moved slots travel.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.llm.common import load, stored, without
from postlake.session import fresh_dir

SLOTS = 8192
ADDED = ["size", "virtual_slot", "shard"]


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``docs`` with ``size`` (UTF-8 bytes of the text plus 8) and ``virtual_slot``.

    The slot is a hash of ``doc_id`` and the text, so rows without an id, or
    with a repeated one, still spread.  A null text counts 8 bytes.
    """
    return docs.select(
        *without(docs, ADDED),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def balance(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """A shard for each slot, with near equal bytes.

    Slots without a valid shard in ``current`` are placed first, the largest
    into the lightest shard.  Then slots move, as few and as small as it takes,
    from the heaviest to the lightest shard while that narrows the gap.
    """
    placed = {s: k for s, k in (current or {}).items() if s in sizes and k < shards}
    loads = [0] * shards
    for slot, shard in placed.items():
        loads[shard] += sizes[slot]
    heap = [(held, shard) for shard, held in enumerate(loads)]
    heapq.heapify(heap)
    for slot in sorted(sizes.keys() - placed.keys(), key=lambda s: (-sizes[s], s)):
        held, shard = heapq.heappop(heap)
        placed[slot] = shard
        heapq.heappush(heap, (held + sizes[slot], shard))
    loads, members = [0] * shards, [set() for _ in range(shards)]
    for slot, shard in placed.items():
        loads[shard] += sizes[slot]
        members[shard].add(slot)
    while True:
        high = max(range(shards), key=loads.__getitem__)
        low = min(range(shards), key=loads.__getitem__)
        gap = loads[high] - loads[low]
        fits = [s for s in members[high] if 0 < sizes[s] < gap]
        if not fits:
            return placed
        slot = min(fits, key=lambda s: (abs(gap / 2 - sizes[s]), s))
        members[high].remove(slot)
        members[low].add(slot)
        loads[high] -= sizes[slot]
        loads[low] += sizes[slot]
        placed[slot] = low


def save_shard_map(
    slotted: DataFrame, path: str, shards: int, slots: int = SLOTS, version: int = 1
) -> DataFrame:
    """Write version ``version`` of the slot-to-shard map under ``path`` and return it.

    Bytes are summed for each slot by Spark; the driver sees one number for a
    slot, so at most ``slots`` of them.  A version after the first edits the
    one before it instead of placing every slot anew.  Returns
    ``virtual_slot, shard, bytes``.
    """
    spark = slotted.sparkSession
    sizes = dict.fromkeys(range(slots), 0)
    sizes.update({r[0]: r[1] for r in slotted.groupBy("virtual_slot").agg(F.sum("size")).collect()})
    before = None
    if version > 1:
        before = {r[0]: r[1] for r in shard_map(spark, path, version - 1).select("virtual_slot", "shard").collect()}
    placed = balance(sizes, shards, before)
    rows = [(slot, shard, sizes[slot]) for slot, shard in sorted(placed.items())]
    spark.createDataFrame(rows, "virtual_slot int, shard int, bytes long").coalesce(1).write.parquet(
        f"{path}/version={version}"
    )
    return shard_map(spark, path, version)


def shard_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int, bytes long").parquet(f"{path}/version={version}")


def assign_shards(slotted: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``slotted`` with the ``shard`` that the map gives its slot.

    The map has one row for a slot, at most a few thousand, so it is broadcast
    and the documents stay where they are.
    """
    return slotted.join(F.broadcast(slot_map.select("virtual_slot", "shard")), "virtual_slot")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the documents into one folder for each shard."""
    assigned.write.partitionBy("shard").parquet(path)


def with_positions(rows: DataFrame) -> DataFrame:
    """``rows`` with ``slot``: a number within its shard, without gaps from 0.

    Rows are numbered within the input partition they come from, and one sum
    for each partition and shard gives the number to start with, so no task
    holds a whole shard.
    """
    rows = stored(rows.withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("shard", "part")
        .count()
        .select("shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    )
    inside = Window.partitionBy("shard", "part").orderBy("virtual_slot", "doc_id", "text_crc32")
    return (
        rows.withColumn("nth", F.row_number().over(inside))
        .join(starts, ["shard", "part"])
        .withColumn("slot", F.col("before") + F.col("nth") - 1)
        .drop("part", "nth", "before")
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard out of 24 of near equal bytes, and its place there."""
    slotted = with_slots(load(spark, folder, "documents"))
    slot_map = save_shard_map(slotted, fresh_dir(spark, "shard-map"), 24)
    rows = assign_shards(slotted, slot_map).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce(F.col("text"), F.lit(""))).alias("text_crc32"),
        "virtual_slot",
        "shard",
    )
    return with_positions(rows).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
