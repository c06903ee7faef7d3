"""Sainte-Lague (Webster) apportionment of blocks to sources, for the overall mix and for each shard.

The mix is divided into equal-sized blocks, which are allocated in proportion to each source's target. A source's
next block has the quotient ``target / (2 * allocated + block_size)``, and the highest quotients are allocated first.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    floor,
    lit,
    sequence,
    transform,
    try_divide,
    when,
)

from lendspark.functions.running import running_sum
from lendspark.operators.series import Series, descending_key


def apportion(sources_df: DataFrame, block_size: int) -> DataFrame:
    """Add a ``granted`` column to ``sources_df`` (key, target) with the amount allocated to each source.

    Each target is split into full blocks and one partial block for the remainder. Full blocks are allocated
    first. Partial blocks follow, ordered by quotient and then key, as long as they bring the total closer to
    the overall target. Each source therefore ends up within one block of its target and the total within half
    a block, no matter how many sources are smaller than a block.
    """
    target = col("target")
    base_allocation = col("held")
    remainder = col("rest")
    base_df = sources_df.withColumn("held", floor(target / block_size) * block_size)
    quotient = coalesce(try_divide(target, 2 * base_allocation + remainder), lit(0.0))
    ranked = Series.of(
        base_df.withColumn("rest", ceil(target) - base_allocation),
        [],
        [descending_key(quotient), "key"],
    )
    unallocated = round(
        ranked.rows.agg(
            F.sum((target - base_allocation).cast("decimal(38, 9)"))
        ).first()[0]
        or 0
    )
    is_remainder_granted = 2 * col("filled") - remainder < 2 * unallocated
    granted = (
        when(is_remainder_granted, base_allocation + remainder)
        .otherwise(base_allocation)
        .alias("granted")
    )
    return ranked.running(filled=running_sum(remainder)).rows.select(
        *sources_df.columns, granted
    )


@dataclass(frozen=True)
class ShardAllocator:
    """Assigns the granted blocks of all sources to ``count`` shards in quotient order.

    A source with n blocks has the quotients n/1, n/3, ... n/(2n - 1). The first j shards contain those above
    count/2j, which is itself a Sainte-Lague apportionment. Each shard therefore gets an equal share of a source to
    within one block, and a block's shard can be computed from its source's ``granted`` column alone, without a join.
    """

    count: int
    block_size: int

    @classmethod
    def of(
        cls, sources_df: DataFrame, block_size: int, blocks_per_shard: int
    ) -> ShardAllocator:
        """Create an allocator with the fewest shards that average at most ``blocks_per_shard`` blocks each."""
        total_blocks = (
            sources_df.agg(F.sum(cls(1, block_size).blocks())).first()[0] or 0
        )
        return cls(max(math.ceil(total_blocks / blocks_per_shard), 1), block_size)

    def blocks(self) -> Column:
        """Return a source's block count, including any partial block."""
        return self.block_at(col("granted") + self.block_size - 1)

    def block_at(self, offset: Column) -> Column:
        """Return the 0-based index of the block that contains an offset in a source's stream."""
        return _integer_divide(offset, lit(self.block_size))

    def shard_of(self, block: Column) -> Column:
        """Return the shard that a source's block is assigned to."""
        return _integer_divide(
            (2 * _to_decimal(block) + 1) * self.count, 2 * self.blocks()
        )

    def first_block(self, shard: Column) -> Column:
        """Return the number of a source's blocks assigned to the shards before ``shard``."""
        return _integer_divide(
            2 * _to_decimal(shard) * self.blocks() + self.count - 1, lit(2 * self.count)
        )

    def holding(self, first_block: Column, last_block: Column) -> Column:
        """Return the array of shards that contain any block in an inclusive range.

        A source with fewer blocks than shards skips some shards, so its blocks are mapped individually.
        """
        per_block_shards = transform(sequence(first_block, last_block), self.shard_of)
        return when(self.blocks() < self.count, per_block_shards).otherwise(
            sequence(*map(self.shard_of, (first_block, last_block)))
        )


def _to_decimal(value: Column) -> Column:
    return value.cast("decimal(19, 0)")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
