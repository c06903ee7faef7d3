"""Shard assignment by consistent hashing with a lookup table (Eisenbud et al., "Maglev", NSDI 2016).

Each shard has its own preference order over the slots of a prime-sized table, and the shards claim
their next free slot round-robin. Slot counts differ by at most one between shards, and adding or
removing a shard reassigns few slots among the others. A row's key hashes to a slot, so assigning
the row takes one lookup in a broadcast table whose size does not depend on the corpus.
"""

import hashlib
import math
from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, xxhash64

from lendspark.functions.numeric import int_array_literal
from lendspark.llm.tables import ROW_COLUMN, pack_row

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 2**21


def build_lookup_table(
    shards: Collection[int], slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Return the shard for each slot. Keep ``slots`` fixed as shards change, and at least 100 times the shard count."""
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % divisor == 0 for divisor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(
            f"the number of slots must be a prime up to {MAX_SLOTS}, not {slots}"
        )
    permutations = [
        (shard, _slot_permutation(shard, slots)) for shard in sorted(set(shards))
    ]
    if not 1 <= len(permutations) <= slots:
        raise ValueError(f"{slots} slots need 1 to {slots} shards")
    shard_by_slot: dict[int, int] = {}
    for i in range(slots):
        shard, preferences = permutations[i % len(permutations)]
        shard_by_slot[
            next(slot for slot in preferences if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(slots)]


def assign_shards(
    docs_df: DataFrame,
    shards: Collection[int],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Append a ``shard`` column, suffixing its name with underscores if it collides with an existing column.

    No shuffle is needed. The shard depends only on ``key``, not on the text, so rows with equal keys share a
    shard, and null is treated like any other key. All columns are preserved, texts may have any length, and empty
    input gives empty output. ``slots`` must be a prime up to ``MAX_SLOTS``, which bounds the broadcast size.
    """
    slot_mapping = posexplode(
        int_array_literal(build_lookup_table(shards, slots), "int")
    ).alias("slot", "shard")
    lookup_df = docs_df.sparkSession.range(1, numPartitions=1).select(slot_mapping)
    hashed_df = docs_df.select(
        pack_row(), pmod(xxhash64(key), lit(slots)).cast("int").alias("slot")
    )
    shard_col = "shard"
    while shard_col in map(str.lower, docs_df.columns):
        shard_col += "_"
    return hashed_df.join(broadcast(lookup_df), "slot").select(
        f"{ROW_COLUMN}.*", col("shard").alias(shard_col)
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the result of ``assign_shards`` to a new directory as Parquet partitioned by shard, and read it back."""
    shard_col = sharded_df.columns[-1]
    # Rebalancing writes a small shard as one file and splits a large one across several tasks.
    sharded_df.hint("rebalance", shard_col).write.partitionBy(shard_col).parquet(
        output_dir, compression="zstd"
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def _slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Yield all slots in the shard's preference order. Any stride visits each slot once because ``slots`` is prime."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    stride = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return ((offset + step * stride) % slots for step in range(slots))
