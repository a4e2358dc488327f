"""Assign documents to shards using a consistent hashing lookup table.

The table follows Eisenbud et al., "Maglev" (2016). Each shard has its own permutation of the slots, and shards claim
their next free slot in round-robin order. Slot counts therefore differ by at most one, and adding or removing a shard
moves few documents between the other shards.
"""

import math
from collections.abc import Sequence
from itertools import count

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

# Keeps shard imbalance within 1%. The minimum size supports up to 655 shards without resizing the table.
SLOTS_PER_SHARD, LEAST_SLOTS = 100, 65_537
# Limits the size of the broadcast lookup table.
MAX_SLOTS = 1 << 22


def build_shard_lookup_table(
    shards: Sequence[int], slots: int | None = None
) -> list[int]:
    """Return the shard assigned to each slot. The result is independent of the order of ``shards``.

    ``slots`` must be prime so that every stride visits all slots. Keep it fixed when adding or removing shards.
    """
    shards = sorted(set(shards))
    slots = slots or next(
        filter(_is_prime, count(max(SLOTS_PER_SHARD * len(shards), LEAST_SLOTS)))
    )
    if not (0 < len(shards) <= slots <= MAX_SLOTS and _is_prime(slots)):
        raise ValueError(
            f"There must be a shard, and slots must be a prime between their number and {MAX_SLOTS}."
        )
    next_slots = [
        xxhash.xxh64_intdigest(str(shard).encode(), seed=0) % slots for shard in shards
    ]
    strides = [
        xxhash.xxh64_intdigest(str(shard).encode(), seed=1) % (slots - 1) + 1
        for shard in shards
    ]
    table = [None] * slots
    for n_filled in range(slots):
        shard_index = n_filled % len(shards)
        while table[next_slots[shard_index]] is not None:
            next_slots[shard_index] = (
                next_slots[shard_index] + strides[shard_index]
            ) % slots
        table[next_slots[shard_index]] = shards[shard_index]
    return table


def assign_shards(
    docs: DataFrame,
    shards: Sequence[int],
    key: str = "doc_id",
    slots: int | None = None,
) -> DataFrame:
    """Add a ``shard`` column derived only from ``key``, without a shuffle.

    Every row is returned, including those with null, empty or long text. Rows with equal keys share a shard, as do
    rows with null keys. An existing ``shard`` column is replaced and all other columns are passed through. Empty
    input returns no rows.
    """
    slot_to_shard = build_shard_lookup_table(shards, slots)
    lookup_table = pa.table(
        {
            "slot": pa.array(range(len(slot_to_shard)), pa.int64()),
            "owner": pa.array(slot_to_shard, pa.int32()),
        }
    )
    assigned_df = docs.select(
        pmod(xxhash64(key), lit(len(slot_to_shard))).alias("slot"),
        struct("*").alias("document"),
    )
    assigned_df = assigned_df.join(
        broadcast(docs.sparkSession.createDataFrame(lookup_table)), "slot", "left"
    )
    return assigned_df.select(
        col("document").withField("shard", col("owner")).alias("document")
    ).select("document.*")


def write_shards(
    docs: DataFrame,
    output_dir: str,
    shards: Sequence[int],
    key: str = "doc_id",
    slots: int | None = None,
) -> DataFrame:
    """Write the output of ``assign_shards`` as Parquet to ``output_dir/shard=<number>``, and read it back.

    Large shards are written by multiple tasks. ``output_dir`` must not already exist.
    """
    assigned_df = assign_shards(docs, shards, key, slots)
    assigned_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )
    return docs.sparkSession.read.schema(assigned_df.schema).parquet(output_dir)


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )
