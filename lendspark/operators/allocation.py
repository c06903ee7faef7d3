"""Allocate lendable shares across tickers to maximize expected income.

Maximizing the sum of rate times shares under one budget and per-ticker caps is a fractional
knapsack with unit weights, so greedy allocation by descending rate is optimal (Dantzig, 1957).
This needs only a sort and a running sum, not a solver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    least,
    lit,
    raise_error,
    when,
)

from lendspark.functions.limits import Limits, share_cap, allocate_within_budget
from lendspark.functions.numeric import finite_or_null
from lendspark.functions.running import running_count, exclusive_running_sum
from lendspark.operators.series import Series, descending_key
from lendspark.operators.skew import GroupSizes


def has_usable_volume() -> Column:
    """Return whether ``avg_daily_volume`` is finite and non-negative, as the liquidity cap requires."""
    return coalesce(finite_or_null("avg_daily_volume") >= 0, lit(False))


def with_caps(candidates: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Add ``concentration_cap``, ``liquidity_cap`` and their minimum, ``cap_shares``.

    ``limits`` provides defaults for any settings columns missing from the candidates. If there is no
    ``avg_daily_volume`` column, total inventory is used instead. An invalid volume raises an error,
    because ignoring it would grant the full concentration cap.
    """
    missing_settings = {
        name: value
        for name, value in limits.columns().items()
        if name not in candidates.columns
    }
    df = candidates.withColumns(missing_settings)
    volume = col("total_inventory")
    if "avg_daily_volume" in df.columns:
        volume = when(has_usable_volume(), col("avg_daily_volume")).otherwise(
            _raise_ticker_error("no usable volume for ")
        )
    caps = {
        "concentration_cap": share_cap(col("cap_fraction"), col("total_inventory")),
        "liquidity_cap": share_cap(col("liquidity_fraction"), volume),
    }
    return df.withColumns(caps).withColumn("cap_shares", least(*caps))


def order_by_rate(
    candidates: DataFrame,
    books: GroupSizes | Sequence[str],
    rate: str = "predicted_rate",
) -> Series:
    """Order each book's candidates by descending rate, breaking ties by ticker."""
    return Series.of(candidates, books, [descending_key(rate), "ticker"])


def allocate_in_order(series: Series, **requests: tuple[Column, Column]) -> Series:
    """For each ``name=(requested, budget)``, add a column with the shares allocated in series order."""
    running_totals = series.running(
        **{
            name: exclusive_running_sum(requested)
            for name, (requested, _) in requests.items()
        }
    )
    return running_totals.with_columns(
        **{
            name: allocate_within_budget(requested, col(name), budget)
            for name, (requested, budget) in requests.items()
        }
    )


def allocate(
    candidates: DataFrame,
    books: GroupSizes | Sequence[str] = (),
    limits: Limits = Limits(),
    *,
    rate: str = "predicted_rate",
    ranked: bool = False,
) -> DataFrame:
    """Add the cap columns and ``allocation_shares`` to the candidates.

    ``books`` lists the key columns of a book; if empty, all rows form one book. Duplicate tickers
    within a book raise an error. Passing ``GroupSizes`` skips this check, so the caller must ensure uniqueness.

    Rate ties are broken by ticker, and non-positive rates get no shares. ``ranked`` also
    adds ``allocation_rank``, ordered by descending shares and then ticker.
    """
    validated_rate = coalesce(
        finite_or_null(rate), _raise_ticker_error("no usable rate for ")
    )
    requested = when(validated_rate > 0, col("cap_shares")).otherwise(0)
    ordered = order_by_rate(with_caps(candidates, limits), books, rate)
    if not isinstance(books, GroupSizes):
        _validate_unique_tickers(ordered.rows, books)
    allocated = allocate_in_order(
        ordered, allocation_shares=(requested, col("total_inventory"))
    )
    if ranked:
        allocated = allocated.reordered(
            [descending_key("allocation_shares"), "ticker"]
        ).running(allocation_rank=running_count())
    return allocated.rows


def binding_limit() -> Column:
    """Return the name of the constraint that determined a row's allocation."""
    return (
        when(col("predicted_rate") <= 0, "rate")
        .when(col("allocation_shares") < col("cap_shares"), "inventory")
        .when(col("liquidity_cap") < col("concentration_cap"), "liquidity")
        .otherwise("concentration")
    )


def outcome(rate: str = "predicted_rate") -> list[Column]:
    """Return the allocation summary aggregates: ``funded_tickers``, ``shares_used`` and ``expected_income``."""
    shares = col("allocation_shares")
    return [
        count_if(shares > 0).alias("funded_tickers"),
        F.sum(shares).alias("shares_used"),
        F.sum(col(rate) * shares).alias("expected_income"),
    ]


def _validate_unique_tickers(candidates: DataFrame, book_keys: Sequence[str]) -> None:
    duplicate = (
        candidates.groupBy(*book_keys, "ticker")
        .count()
        .filter(col("count") > 1)
        .first()
    )
    if duplicate:
        raise ValueError(f"{duplicate.ticker} is in one book more than once")


def _raise_ticker_error(message_prefix: str) -> Column:
    return raise_error(concat(lit(message_prefix), col("ticker")))
