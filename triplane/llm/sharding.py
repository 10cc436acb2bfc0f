"""Even and stable placement of rows on named shards.

Every shard has its own order of preference over the slots of a prime-sized
table, and the shards take turns claiming their next free slot.  Each gets
the same number of slots to within one, and adding or removing a shard moves
few slots besides its own.  A row's slot is a hash of its key, so placement
is one lookup in a table whose size does not depend on the data.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A prime well over a hundred times the usual number of shards.
TABLE_SIZE = 65_537


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard number that owns each slot."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct names, at least one and no more than there are slots")
    if size < 2 or any(size % n == 0 for n in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime number")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(d[:8], "big") % size for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in digests]
    table, free = [-1] * size, size
    while free:
        for shard in range(len(shards)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % size
            table[place[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def place_on_shards(frame: DataFrame, keys: list[str], shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """The ``keys`` columns of every row with its ``slot`` and ``shard`` name.

    Repeated rows are each returned and share a shard.  A null in a key is
    hashed as an absent value, so rows with null keys are placed too.  Other
    columns of ``frame`` are not read.  An empty table gives an empty result.
    """
    owners = ",".join(map(str, lookup_table(shards, size)))
    names = F.array(*[F.lit(name) for name in shards])
    table = frame.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
    table = table.select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))
    slot = F.pmod(F.xxhash64(*keys), F.lit(size)).cast("int")
    # Broadcast is safe: the table has ``size`` rows whatever the data.
    return frame.select(*keys, slot.alias("slot")).join(F.broadcast(table), "slot").select(*keys, "slot", "shard")
