"""Placement of documents on shards through a shared lookup table."""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime well above a hundred times the usual number of shards keeps their shares within a percent.
SLOTS = 65_537


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot.

    Every shard prefers the slots in an order of its own, a walk through the prime-sized table.
    The shards take turns claiming the next free slot of that order until none is left. Shares so
    differ by one slot at most, and adding or removing a shard moves few other slots.
    """
    if slots < len(shards) or slots < 2 or any(slots % n == 0 for n in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime, at least the number of shards")
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need different names, and at least one is needed")
    at = [xxhash.xxh64_intdigest(name, 1) % slots for name in shards]
    steps = [xxhash.xxh64_intdigest(name, 2) % (slots - 1) + 1 for name in shards]
    owner, free = [-1] * slots, slots
    while True:
        for shard, step in enumerate(steps):
            slot = at[shard]
            while owner[slot] >= 0:
                slot = (slot + step) % slots
            owner[slot], at[shard], free = shard, (slot + step) % slots, free - 1
            if not free:
                return owner


def place(docs: DataFrame, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``slot`` and ``shard`` of every document.

    The id decides alone, so a document stays where it is when its text changes, and a source that
    holds many documents spreads over all shards. Rows without an id are placed by their text.
    Repeated ids share a shard. The table's size is fixed by ``slots``, so it is broadcast.
    """
    names = [(slot, shards[shard]) for slot, shard in enumerate(lookup_table(shards, slots))]
    table = docs.sparkSession.createDataFrame(names, "slot int, shard string")
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64(F.col("doc_id").cast("long")))
    slotted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.pmod(key, F.lit(slots)).cast("int").alias("slot"))
    return slotted.join(F.broadcast(table), "slot").select("doc_id", "slot", "shard")
