"""Sharding of records by fixed virtual slots and a versioned slot-to-shard map.

A record's slot never changes: it is a hash of the record. Which shard holds a
slot is a small table that is edited, not recomputed, when shards fill
unevenly, so that a rebalance moves few records.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlens.llm.tables import store
from demandlens.session import run_folder

SLOTS = 4096
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16
#: Records that are numbered together, on average.
NUMBERED_ROWS = 10_000


def rebalance(shard_of: dict[int, int], slot_bytes: dict[int, int], shards: int,
              tolerance: float = 0.001) -> dict[int, int]:
    """Edit a slot-to-shard map until the shards hold nearly the same bytes.

    Each shard keeps what fits into an equal share, the largest slots first; the
    rest goes to the emptiest shards. Within ``tolerance`` the map stays as it is.
    """
    share = sum(slot_bytes.values()) / shards
    full = [0] * shards
    for slot, shard in shard_of.items():
        if shard < shards:
            full[shard] += slot_bytes.get(slot, 0)
    if all(s < shards for s in shard_of.values()) and max(full) <= share * (1 + tolerance):
        return dict(shard_of)
    edited, free, full = {}, [], [0] * shards
    for slot in sorted(shard_of, key=lambda s: (-slot_bytes.get(s, 0), s)):
        shard, size = shard_of[slot], slot_bytes.get(slot, 0)
        if shard < shards and full[shard] + size <= share:
            edited[slot] = shard
            full[shard] += size
        else:
            free.append(slot)
    emptiest = [(size, shard) for shard, size in enumerate(full)]
    heapq.heapify(emptiest)
    for slot in free:
        size, shard = heapq.heappop(emptiest)
        edited[slot] = shard
        heapq.heappush(emptiest, (size + slot_bytes.get(slot, 0), shard))
    return edited


def save_map(spark: SparkSession, root: str, version: int, shard_of: dict[int, int]) -> None:
    """Add a version of the slot-to-shard map; earlier versions stay readable."""
    rows = [(slot, shard) for slot, shard in sorted(shard_of.items())]
    (spark.createDataFrame(rows, "virtual_slot int, shard int").coalesce(1)
     .write.mode("error").parquet(f"{root}/version={version}"))


def read_map(spark: SparkSession, root: str, version: int) -> DataFrame:
    """The slot-to-shard map of one version: virtual_slot, shard."""
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{root}/version={version}")


def shard_documents(docs: DataFrame, shards: int, map_root: str | None = None) -> DataFrame:
    """Deal documents out to ``shards`` shards of nearly equal bytes.

    ``docs`` has doc_id and text; other columns are ignored. Returns doc_id, size
    (UTF-8 bytes of the text and 16 more), text_crc32, virtual_slot, shard and
    position, the gapless number of the record within its shard. A null text
    has no bytes and the checksum of an empty one; repeated rows are records of
    their own; an empty table gives no rows. Version 1 of the map under
    ``map_root`` deals slots out in turn, version 2 is edited by measured bytes.
    """
    spark = docs.sparkSession
    root = map_root or run_folder(spark, "slot-map")
    text = F.coalesce("text", F.lit(""))
    records = docs.select("doc_id", (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("long").alias("size"),
                          F.crc32(text.cast("binary")).alias("text_crc32"))
    key = F.xxhash64("doc_id", "text_crc32", "size")
    records = store(records.withColumn("virtual_slot", F.pmod(key, F.lit(SLOTS)).cast("int")),
                    "shard-records")
    slots = records.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    slots = slots.collect()  # never more than SLOTS rows
    dealt = {slot: slot % shards for slot in range(SLOTS)}
    save_map(spark, root, 1, dealt)
    save_map(spark, root, 2, rebalance(dealt, {r.virtual_slot: r.size for r in slots}, shards))

    # Records are numbered in small groups, whose sizes give each group its first number.
    groups = max(1, sum(r.n for r in slots) // (SLOTS * NUMBERED_ROWS))
    placed = (records.join(F.broadcast(read_map(spark, root, 2)), "virtual_slot")
              .withColumn("part", F.pmod(F.xxhash64("text_crc32", "doc_id", F.lit(1)), F.lit(groups))))
    group = ["shard", "virtual_slot", "part"]
    before = Window.partitionBy("shard").orderBy("virtual_slot", "part")
    first = (placed.groupBy(group).agg(F.count("*").alias("n"))
             .select(*group, (F.sum("n").over(before) - F.col("n")).alias("first")))
    within = F.row_number().over(Window.partitionBy(group).orderBy("doc_id", "text_crc32")) - 1
    return (placed.withColumn("within", within).join(first, group)
            .select("doc_id", "size", "text_crc32", "virtual_slot", "shard",
                    (F.col("first") + F.col("within")).alias("position")))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return shard_documents(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
