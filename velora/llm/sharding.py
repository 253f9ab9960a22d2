"""Sharding by a permutation-filled lookup table.

Every shard ranks the slots of a prime-sized table in an order of its own. The
shards take turns claiming their next free slot until the table is full, so all
hold almost equally many slots, and adding or removing a shard moves few keys.
The table is broadcast; placing a row is one hash and one lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velora.llm.text import free_names
from velora.sources.tables import read_table

#: Prime number of slots; bounds the broadcast table.
SLOTS = 65_537
SHARDS = 64


def _hash(text: str) -> int:
    """64-bit FNV-1a."""
    value = 0xCBF29CE484222325
    for byte in text.encode():
        value = (value ^ byte) * 0x100000001B3 % (1 << 64)
    return value ^ value >> 32


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot. ``slots`` is a prime above the number of shards."""
    if not shards or slots <= len(shards):
        raise ValueError("sharding needs at least one shard and more slots than shards")
    preferred = [_hash(f"{name}/offset") % slots for name in shards]
    skip = [_hash(f"{name}/skip") % (slots - 1) + 1 for name in shards]
    owner = [-1] * slots
    claimed = 0
    while True:
        for shard in range(len(shards)):
            slot = preferred[shard]
            while owner[slot] >= 0:
                slot = (slot + skip[shard]) % slots
            owner[slot] = shard
            preferred[shard] = (slot + skip[shard]) % slots
            claimed += 1
            if claimed == slots:
                return owner


def place_rows(rows: DataFrame, keys: list[str], shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``slot`` and ``shard`` (a name), by a hash of the key columns.

    Equal keys share a shard; a NULL key is a key like any other. Existing
    columns of these two names are replaced unless they are keys.
    """
    owners = ",".join(map(str, lookup_table(shards, slots)))
    table = rows.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
    at, slot, shard = free_names(rows, "at", "at_slot", "of_shard")
    table = table.select(
        F.col("slot").alias(slot),
        F.element_at(F.array(*map(F.lit, shards)), F.col("owner").cast("int") + 1).alias(shard),
    )
    placed = rows.withColumn(at, F.pmod(F.xxhash64(*keys), F.lit(slots)))
    joined = placed.join(F.broadcast(table), F.col(at) == F.col(slot))
    return joined.withColumns({"slot": F.col(at), "shard": F.col(shard)}).drop(at, slot, shard)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, by its id."""
    docs = read_table(spark, root, "documents").select("doc_id")
    return place_rows(docs, ["doc_id"], [f"shard-{k:04d}" for k in range(SHARDS)])
