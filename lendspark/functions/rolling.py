"""Window frames and rolling statistics. A statistic is null if its window contains a null or has too few rows."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import count, lag, last, sqrt, stddev_samp, when

from lendspark.functions.numeric import as_column


def so_far(window: WindowSpec) -> WindowSpec:
    """Return the frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before_row(window: WindowSpec) -> WindowSpec:
    """Return the frame of all preceding rows in the partition, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def forward_fill(value: Column | str, window: WindowSpec) -> Column:
    """Return the latest non-null value at or before the current row."""
    return last(value, ignorenulls=True).over(so_far(window))


def lags(
    value: Column | str, window: WindowSpec, offsets: Iterable[int]
) -> list[Column]:
    """Return one lagged column per offset. Offset 0 is the current row."""
    return [
        lag(value, offset).over(window) if offset else as_column(value)
        for offset in offsets
    ]


def row_sum(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(add, columns)


def row_stddev(columns: Sequence[Column]) -> Column:
    """Return the row-wise sample standard deviation of the given columns.

    Shifting by the first value avoids catastrophic cancellation and gives exactly zero for equal values.
    """
    deltas = [column - columns[0] for column in columns[1:]]
    sum_of_squares = row_sum(delta**2 for delta in deltas)
    return sqrt((sum_of_squares - row_sum(deltas) ** 2 / len(columns)) / len(deltas))


def rolling_stddev(value: Column | str, window: WindowSpec, window_size: int) -> Column:
    """Return the sample standard deviation of the last ``window_size`` values, including the current row."""
    frame = window.rowsBetween(1 - window_size, Window.currentRow)
    return when(count(value).over(frame) == window_size, stddev_samp(value).over(frame))
