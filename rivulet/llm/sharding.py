"""Placement of rows on shards by a permutation-filled lookup table.

Each shard prefers the slots of a prime-sized table in an order of its own, and
the shards take turns claiming their next free slot. Every shard ends with the
same number of slots, give or take one, and if a shard leaves, few of the other
shards' slots change hands. A row's place is then one lookup of its key's hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import read_table

SLOTS = 65_537
SHARDS = 64


def preferences(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> list[tuple[int, int]]:
    """(first slot, step) of each shard's order of slots, from two hashes of its name."""
    if not shards:
        return []
    names = spark.range(len(shards)).select(F.get(F.array(*map(F.lit, shards)), F.col("id").cast("int")).alias("shard"), "id")
    step = F.pmod(F.xxhash64(F.lit("step"), "shard"), F.lit(slots - 1)) + 1
    return [tuple(r) for r in names.orderBy("id").select(F.pmod(F.xxhash64("shard"), F.lit(slots)), step).collect()]


def fill(orders: list[tuple[int, int]], slots: int = SLOTS) -> list[int]:
    """The number of the shard that claims each slot; ``slots`` is a prime above the number of shards."""
    owner, at, left = [-1] * slots, [first for first, _ in orders], slots
    while left and orders:
        for shard, (_, step) in enumerate(orders):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step) % slots
            owner[at[shard]] = shard
            left -= 1
            if not left:
                break
    return owner


def lookup_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """(slot, shard): the filled table, whose size depends on nothing but ``slots``."""
    owners = ",".join(map(str, fill(preferences(spark, shards, slots), slots)))
    filled = spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
    return filled.select("slot", F.get(F.array(*map(F.lit, shards)), F.col("owner").cast("int")).alias("shard"))


def place(rows: DataFrame, keys: list[str], table: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to each row by the hash of its ``keys``.

    Equal keys share a shard, so a key that many rows have needs further columns
    in ``keys`` to spread them. Null keys have a place like any other value.
    Columns named slot or shard are replaced.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")
    return rows.drop("shard").withColumn("slot", slot).join(F.broadcast(table), "slot", "left")


def sharded_documents(spark: SparkSession, folder: str, shards: int = SHARDS) -> DataFrame:
    """The shard of each document, with the bytes that it brings there."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    names = [f"shard-{i:05d}" for i in range(shards)]
    return place(docs, ["doc_id"], lookup_table(spark, names)).select("doc_id", "slot", "shard", "n_bytes")
