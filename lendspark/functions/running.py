"""Cumulative aggregates that can be computed block by block over a long series."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    last,
    lit,
    product,
    try_add,
    try_sum,
    when,
)

from lendspark.functions.numeric import MAX_LONG, as_column, last_known
from lendspark.functions.rolling import before_row, so_far


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of ``value``.

    ``over(column, frame)`` aggregates a window frame, and ``total(column, order)`` aggregates a whole block.
    ``resume(carry, local)`` merges the aggregate of the preceding blocks, which may be null, with the
    aggregate within the current block.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    total: Callable[[Column, Column], Column]
    resume: Callable[[Column, Column], Column]
    frame: Callable[[WindowSpec], WindowSpec] = so_far

    def along(self, window: WindowSpec) -> Column:
        """Evaluate the aggregate at each row of an ordered window."""
        return self.over(self.value, self.frame(window))


def running_sum(value: Column | str) -> RunningAggregate:
    """Build a cumulative sum. Values must not be null."""
    return _commutative_aggregate(
        value, F.sum, lambda carry, local: coalesce(carry + local, local)
    )


def running_count() -> RunningAggregate:
    """Build a cumulative count, which is the 1-based row number within each group."""
    return running_sum(lit(1))


def running_max(value: Column | str) -> RunningAggregate:
    """Build a cumulative maximum."""
    return _commutative_aggregate(value, F.max, greatest)


def running_product(value: Column | str) -> RunningAggregate:
    """Build a cumulative product. Values must not be null. A zero product stays zero even if later factors overflow."""

    def merge(carry: Column, local: Column) -> Column:
        return when(carry == 0, 0.0).otherwise(coalesce(carry * local, local))

    return _commutative_aggregate(value, product, merge)


def running_last(value: Column | str) -> RunningAggregate:
    """Build a forward fill, which gives the latest non-null value at each row."""
    return RunningAggregate(
        as_column(value),
        over=lambda column, frame: last(column, ignorenulls=True).over(frame),
        total=last_known,
        resume=lambda carry, local: coalesce(local, carry),
    )


def exclusive_running_sum(value: Column | str) -> RunningAggregate:
    """Build an exclusive prefix sum of non-negative integers that saturates at ``MAX_LONG`` instead of overflowing."""
    max_long = lit(MAX_LONG)

    def saturating_sum(column: Column, frame: WindowSpec) -> Column:
        return when(count("*").over(frame) == 0, 0).otherwise(
            coalesce(try_sum(column).over(frame), max_long)
        )

    return RunningAggregate(
        as_column(value),
        saturating_sum,
        total=lambda column, order: coalesce(try_sum(column), max_long),
        resume=lambda carry, local: coalesce(try_add(carry, local), max_long),
        frame=before_row,
    )


def _commutative_aggregate(
    value: Column | str,
    agg_func: Callable,
    merge_func: Callable[[Column, Column], Column],
) -> RunningAggregate:
    return RunningAggregate(
        as_column(value),
        over=lambda column, frame: agg_func(column).over(frame),
        total=lambda column, order: agg_func(column),
        resume=merge_func,
    )
