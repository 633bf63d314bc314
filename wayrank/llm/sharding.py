"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table. In round-robin order, each shard
takes the first free slot in its permutation. Slot counts therefore differ by at most one, and adding or
removing a shard moves few rows between the others. Assigning a row costs one hash and one lookup, using only
native Spark operators.
"""

import hashlib
import math
from collections.abc import Iterable
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SLOTS = 65_537

# Caps the size of the broadcast table, which depends only on the parameters and never on the data.
MAX_SLOTS = 2_000_003


def build_slot_table(shards: Iterable[int], slots: int = TABLE_SLOTS) -> list[int]:
    """Return the shard for each slot. Use at least 100 slots per shard to keep load imbalance within 1%."""
    shards = sorted(set(shards))
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"the number of slots must be a prime up to {MAX_SLOTS}")
    if not 0 < len(shards) <= slots:
        raise ValueError(
            "there must be at least one shard, and at least one slot for each"
        )
    next_slot = {shard: _hash_shard("offset", shard) % slots for shard in shards}
    stride = {shard: _hash_shard("stride", shard) % (slots - 1) + 1 for shard in shards}
    slot_to_shard = [None] * slots
    for shard in islice(cycle(shards), slots):
        while slot_to_shard[next_slot[shard]] is not None:
            next_slot[shard] = (next_slot[shard] + stride[shard]) % slots
        slot_to_shard[next_slot[shard]] = shard
    return slot_to_shard


def lookup_table(
    spark: SparkSession, shards: Iterable[int], slots: int = TABLE_SLOTS
) -> DataFrame:
    """Return the lookup table as a DataFrame with ``slot`` and ``shard`` columns."""
    slot_to_shard = F.from_json(
        F.lit(str(build_slot_table(shards, slots))), "array<int>"
    )
    return spark.range(1, numPartitions=1).select(
        F.posexplode(slot_to_shard).alias("slot", "shard")
    )


def assign_shards(
    rows: DataFrame,
    shards: Iterable[int],
    key: str = "doc_id",
    slots: int = TABLE_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle, replacing existing columns with those names.

    Assignment depends only on ``key``, so duplicate rows are co-located, text content is irrelevant, and large
    sources are distributed like any other. Null keys all map to one slot. Empty input produces empty output.
    """
    rows = rows.drop("slot", "shard")
    with_slot = rows.withColumn(
        "slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")
    )
    lookup = F.broadcast(lookup_table(rows.sparkSession, shards, slots))
    return with_slot.join(lookup, with_slot["slot"] == lookup["slot"]).drop(
        lookup["slot"]
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard``. Adaptive query execution splits large shards into multiple files."""
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _hash_shard(salt: str, shard: int) -> int:
    return int.from_bytes(
        hashlib.sha256(f"{salt} {shard}".encode()).digest()[:8], "little"
    )
