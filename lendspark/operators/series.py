"""Skew-tolerant window computations over ordered groups of any size.

A window function sends each group to a single task, which fails when one ticker or book holds a
large fraction of a table. ``Series`` uses plain windows for normal-sized groups and range-partitions
oversized groups into consecutive blocks that are processed in parallel. Each block receives state
from the preceding blocks in one of two ways:

* for running totals, a *carry*: the aggregate of all earlier blocks;
* for lags and rolling statistics, a *halo*: copies of the rows just before the block.

In both cases the result matches a single window over the whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from lendspark.functions.numeric import as_column
from lendspark.functions.rolling import before_row, forward_fill
from lendspark.functions.running import RunningAggregate, running_count
from lendspark.operators.skew import GroupSizes
from lendspark.workspace import materialize, spread

BLOCK_COL = "_block"
GLOBAL_GROUP_COL = "_whole_table"


@dataclass(frozen=True)
class Series:
    """Grouped rows sorted by ascending ``order``, which must be unique and non-null within each group."""

    groups: GroupSizes
    order: tuple[Column, ...]
    ordinary: DataFrame
    blocks: DataFrame | None = None
    blocks_are_stored: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        groups: GroupSizes | Sequence[str],
        order: Sequence[Column | str],
    ) -> Series:
        """Build a series from ``df``, grouped by key columns or by precomputed ``GroupSizes``.

        With no key columns the whole table is one group.
        """
        if not isinstance(groups, GroupSizes):
            df = materialize(df if groups else df.withColumn(GLOBAL_GROUP_COL, lit(0)))
            groups = GroupSizes.measure(df, groups or [GLOBAL_GROUP_COL])
        order = tuple(as_column(column) for column in order)
        if not groups.pieces:
            return cls(groups, order, df)
        # Range boundaries are sampled, so materialize the blocks to keep them stable in later stages.
        blocks = materialize(
            df.filter(groups.is_oversized())
            .repartitionByRange(sum(groups.pieces.values()), *groups.keys, *order)
            .withColumn(BLOCK_COL, spark_partition_id())
        )
        return cls(
            groups,
            order,
            df.filter(~groups.is_oversized()),
            blocks,
            blocks_are_stored=True,
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, including the columns added so far."""
        combined = (
            self.ordinary
            if self.blocks is None
            else self.ordinary.unionByName(self.blocks.drop(BLOCK_COL))
        )
        return combined.drop(GLOBAL_GROUP_COL)

    def with_columns(self, **columns: Column) -> Series:
        """Add columns that depend only on the current row."""
        blocks = None if self.blocks is None else self.blocks.withColumns(columns)
        return replace(self, ordinary=self.ordinary.withColumns(columns), blocks=blocks)

    def reordered(self, order: Sequence[Column | str]) -> Series:
        """Return a series with the same groups and a new sort order."""
        if self.blocks is None:
            return Series.of(self.ordinary, self.groups, order)
        return replace(
            Series.of(self.blocks.drop(BLOCK_COL), self.groups, order),
            ordinary=self.ordinary,
        )

    def running(self, **aggregates: RunningAggregate) -> Series:
        """Add cumulative aggregates."""

        def add_aggregates(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumns(
                {name: agg.along(window) for name, agg in aggregates.items()}
            )

        ordinary = add_aggregates(self.ordinary, self._window())
        if self.blocks is None:
            return replace(self, ordinary=ordinary)

        blocks = self._stored_blocks()
        # Safe to broadcast: there is one carry per block of an oversized group, so only a few per shuffle partition.
        carries = broadcast(self._carries(blocks, aggregates))
        aggregated_blocks = (
            add_aggregates(self._one_task_each(blocks), self._window(BLOCK_COL))
            .join(carries, struct(*self.groups.keys, BLOCK_COL) == col("_carry_to"))
            .withColumns(
                {
                    name: agg.resume(col("_carry")[name], col(name))
                    for name, agg in aggregates.items()
                }
            )
        )
        return Series(
            self.groups, self.order, ordinary, aggregated_blocks.drop(*carries.columns)
        )

    def trailing(
        self,
        lookback: int,
        compute: Callable[[DataFrame, WindowSpec], DataFrame],
        fill: str | None = None,
    ) -> Series:
        """Apply ``compute(df, window)``, which may read at most ``lookback`` preceding rows.

        The column named by ``fill`` is forward-filled first. The fill is not limited by ``lookback``.
        """

        def fill_and_compute(df: DataFrame, window: WindowSpec) -> DataFrame:
            return compute(
                df.withColumn(fill, forward_fill(fill, window)) if fill else df, window
            )

        ordinary = fill_and_compute(
            spread(self.ordinary, *self.groups.keys), self._window()
        )
        if self.blocks is None:
            return replace(self, ordinary=ordinary)

        blocks = self._stored_blocks()
        halos = self._halos(blocks, lookback, fill).withColumn("_is_halo", lit(True))
        padded = self._one_task_each(
            blocks.withColumn("_is_halo", lit(False)).unionByName(halos)
        )
        computed = (
            fill_and_compute(padded, self._window(BLOCK_COL))
            .filter(~col("_is_halo"))
            .drop("_is_halo")
        )
        return Series(self.groups, self.order, ordinary, computed)

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.groups.keys, *extra_keys).orderBy(*self.order)

    def _stored_blocks(self) -> DataFrame:
        return self.blocks if self.blocks_are_stored else materialize(self.blocks)

    def _one_task_each(self, blocks: DataFrame) -> DataFrame:
        """Repartition by block ID. Blocks of one key compress so well that AQE would otherwise coalesce them."""
        return blocks.repartitionById(sum(self.groups.pieces.values()), BLOCK_COL)

    def _carries(
        self, blocks: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For each block, compute every aggregate over the preceding blocks of its group."""
        keys = self.groups.keys
        block_totals = blocks.groupBy(*keys, BLOCK_COL).agg(
            *(
                agg.total(agg.value, struct(*self.order)).alias(name)
                for name, agg in aggregates.items()
            )
        )
        preceding_window = before_row(Window.partitionBy(*keys).orderBy(BLOCK_COL))
        carry = struct(
            *(
                agg.over(col(name), preceding_window).alias(name)
                for name, agg in aggregates.items()
            )
        )
        # Struct equality is null-safe per field, so groups with a null key still join to their carries.
        return block_totals.select(
            struct(*keys, BLOCK_COL).alias("_carry_to"), carry.alias("_carry")
        )

    def _halos(self, blocks: DataFrame, lookback: int, fill: str | None) -> DataFrame:
        """Return the ``lookback`` rows preceding each block, tagged with that block's ID."""
        if fill:
            # The last non-null and last null rows of every block are enough to forward-fill its tail.
            block_tails = self._last_rows(blocks, lookback, col(fill).isNull())
            blocks = block_tails.withColumn(fill, forward_fill(fill, self._window()))
        # If a block is shorter than the lookback, a row can belong to the halos of several later blocks.
        target_blocks = collect_set(BLOCK_COL).over(
            self._window().rowsBetween(1, lookback)
        )
        return (
            self._last_rows(blocks, lookback)
            .withColumn("_readers", array_except(target_blocks, array(BLOCK_COL)))
            .withColumn(BLOCK_COL, explode("_readers"))
            .drop("_readers")
        )

    def _last_rows(
        self, blocks: DataFrame, num_rows: int, *extra_keys: Column
    ) -> DataFrame:
        descending_window = Window.partitionBy(
            *self.groups.keys, BLOCK_COL, *extra_keys
        ).orderBy(*map(desc, self.order))
        ranked = blocks.withColumn("_from_end", row_number().over(descending_window))
        return ranked.filter(col("_from_end") <= num_rows).drop("_from_end")


def descending_key(value: Column | str) -> Column:
    """Negate a numeric column so that a ``Series`` sorts it in descending order."""
    return 0 - as_column(value)


def number_rows(
    df: DataFrame,
    groups: GroupSizes | Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return Series.of(df, groups, order).running(**{output_col: running_count()}).rows
