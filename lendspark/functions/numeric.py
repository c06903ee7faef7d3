"""Numeric helpers that return null for undefined results instead of raising an error or returning NaN."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    max_by,
    sequence,
    try_divide,
    when,
)

MAX_LONG = 2**63 - 1


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return col(value) if isinstance(value, str) else value


def int_array_literal(values: Iterable[int], element_type: str) -> Column:
    """Build an integer array literal, sent to the JVM as one string to avoid a Py4J call per element."""
    return from_json(lit(str(list(values))), f"array<{element_type}>")


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(as_column(value).cast("double")) < float("inf"), as_column(value))


def relative_change(value: Column | str, previous: Column | str) -> Column:
    """Return ``value / previous - 1``, or null if either is null or ``previous`` is zero."""
    return try_divide(value, previous) - 1


def truncate_to_long(value: Column) -> Column:
    """Truncate a double to a long, returning null if it does not fit in 64 bits."""
    return when((value >= -(2.0**63)) & (value < 2.0**63), value.try_cast("long"))


def total(value: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null values, or zero if there are none."""
    return coalesce(F.sum(value), lit(0))


def last_known(value: Column | str, order: Column | str) -> Column:
    """Aggregate function: return the last non-null value when sorted by ``order``."""
    return max_by(value, when(as_column(value).isNotNull(), as_column(order)))


def inclusive_range(first: Column, last: Column) -> Column:
    """Return the integers from ``first`` to ``last`` inclusive. An empty range gives null, not a descending array."""
    return when(first <= last, sequence(first, last))
