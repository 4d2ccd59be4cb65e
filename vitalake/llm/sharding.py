"""Placing documents on shards with a lookup table.

Each shard has its own order of preference over the slots of a table, and the shards
take turns to claim the next free slot in theirs. So each gets an equal share, and if a
shard is added or lost, few other slots change hands. A document's slot is a hash of its
key, which makes placement one look into a small table that every executor holds.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65537


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard for each slot. ``slots`` is prime and well above the number of shards."""
    if not 0 < len(shards) <= slots or slots < 3 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime of at least the number of shards")
    draws = [blake2b(name.encode(), digest_size=16).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % slots for d in draws]
    skip = [int.from_bytes(d[8:], "big") % (slots - 1) + 1 for d in draws]
    table, free = [-1] * slots, slots
    while free:
        for shard in range(min(len(shards), free)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + skip[shard]) % slots
            table[at[shard]] = shard
            free -= 1
    return table


def assign_shards(documents: DataFrame, shards: int | list[str] = 256, key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """The documents with their ``slot`` and ``shard`` (from 0).

    Rows with the same key, null included, go to the same shard. The table has ``slots``
    rows whatever the data, so it is broadcast. Columns named ``slot`` or ``shard`` are
    replaced.
    """
    names = [f"shard-{i}" for i in range(shards)] if isinstance(shards, int) else shards
    table = documents.sparkSession.createDataFrame(list(enumerate(fill_table(names, slots))), "slot int, shard int")
    keep = [c for c in documents.columns if c not in ("slot", "shard")]
    placed = documents.select(*[F.col(f"`{c}`") for c in keep], F.pmod(F.xxhash64(f"`{key}`"), F.lit(slots)).cast("int").alias("slot"))
    return placed.join(F.broadcast(table), "slot").select(*[F.col(f"`{c}`") for c in keep], "slot", "shard")
