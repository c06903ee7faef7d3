"""Input validation and allocation reports for multiple lending books."""

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    try_add,
    try_multiply,
    when,
)

from lendspark.functions.limits import Limits, share_cap
from lendspark.functions.numeric import MAX_LONG, finite_or_null
from lendspark.operators.allocation import (
    order_by_rate,
    has_usable_volume,
    outcome,
    allocate_in_order,
)
from lendspark.operators.skew import GroupSizes

SWEEP_COLUMNS = ("inventory_pct", "cap_pct", "liquidity_pct")


def resolve_book_settings(books: DataFrame, defaults: Limits = Limits()) -> DataFrame:
    """Fill null settings with defaults, and set ``bad_settings`` if any is negative or not finite."""
    settings = {
        name: coalesce(name, default) for name, default in defaults.columns().items()
    }
    is_invalid = reduce(
        or_, (finite_or_null(name).isNull() | (col(name) < 0) for name in settings)
    )
    return books.withColumns(settings).withColumn("bad_settings", is_invalid)


def validate_candidates(
    candidates: DataFrame, books: DataFrame, group_sizes: GroupSizes
) -> DataFrame:
    """Join current candidates to their book's settings and add the first rejection ``reason``, or null if valid.

    Volume is validated only if the candidates have an ``avg_daily_volume`` column.
    """
    reason = (
        when(col("bad_settings").isNull(), "unknown_book")
        .when(col("bad_settings"), "bad_settings")
        .when(finite_or_null("predicted_rate").isNull(), "bad_rate")
    )
    if "avg_daily_volume" in candidates.columns:
        reason = reason.when(~has_usable_volume(), "bad_volume")
    return (
        group_sizes.lookup(candidates, resolve_book_settings(books))
        .withColumn("reason", reason)
        .drop("bad_settings")
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the candidates that passed validation."""
    return validated_df.filter(col("reason").isNull()).drop("reason")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the candidates that failed validation."""
    return validated_df.filter(col("reason").isNotNull())


def compute_book_totals(allocations: DataFrame, books: DataFrame) -> DataFrame:
    """Summarize each valid book: shares used and left, expected income, and the marginal rate of one more share."""
    has_capacity = (col("predicted_rate") > 0) & (
        col("allocation_shares") < col("cap_shares")
    )
    marginal_rate = F.max(when(has_capacity, col("predicted_rate"))).alias(
        "marginal_rate"
    )
    totals = allocations.groupBy("book_id").agg(*outcome(), marginal_rate)
    valid_books = resolve_book_settings(books).filter(~col("bad_settings"))
    return (
        valid_books.join(totals, "book_id", "left")
        .fillna(0)
        .withColumn("shares_left", col("total_inventory") - col("shares_used"))
        .select(
            "book_id",
            "funded_tickers",
            "shares_used",
            "shares_left",
            "expected_income",
            "marginal_rate",
        )
    )


def market_limit() -> Column:
    """Return a per-ticker aggregate for the maximum shares that all books combined should lend."""
    return share_cap(Limits().liquidity_fraction, F.max("avg_daily_volume")).alias(
        "market_limit"
    )


def compute_crowding(allocations: DataFrame) -> DataFrame:
    """Compute each funded ticker's total shares across books and their excess over the market limit.

    The total, limit and excess are computed exactly, and only clamped to ``MAX_LONG`` on output.
    """
    ticker_totals = allocations.groupBy("ticker").agg(
        count_if(col("allocation_shares") > 0).alias("funding_books"),
        F.sum(col("allocation_shares").cast("decimal(28, 0)")).alias("total_shares"),
        market_limit(),
        _exact_floor(Limits().liquidity_fraction * F.max("avg_daily_volume")).alias(
            "exact_limit"
        ),
    )
    excess = greatest(col("total_shares") - col("exact_limit"), lit(0))
    decimal_cols = {"total_shares": col("total_shares"), "excess_shares": excess}
    clamped_cols = {
        name: least(shares, lit(MAX_LONG)).cast("long")
        for name, shares in decimal_cols.items()
    }
    return (
        ticker_totals.filter(col("funding_books") > 0)
        .withColumns(clamped_cols)
        .drop("exact_limit")
    )


def sweep_limits(
    candidates: DataFrame,
    group_sizes: GroupSizes,
    inventory_pcts: Sequence[int] = (50, 100, 200),
    cap_pcts: Sequence[int] = (10, 20, 40),
    liquidity_pcts: Sequence[int] = (2, 5, 10),
) -> DataFrame:
    """Summarize each book's allocation for every combination of inventory, concentration and liquidity percentages.

    The allocation order does not depend on the limits, so the scenarios are computed as columns in
    one sorted pass instead of by replicating the candidate rows.
    """
    budgets = {f"budget_{pct}": _percent_of_inventory(pct) for pct in inventory_pcts}
    volume = when(col("predicted_rate") > 0, col("avg_daily_volume")).otherwise(0)
    caps = {f"liquid_{pct}": share_cap(pct / 100, volume) for pct in liquidity_pcts}
    for inventory, cap in product(inventory_pcts, cap_pcts):
        caps[f"most_{inventory}_{cap}"] = share_cap(
            cap / 100, col(f"budget_{inventory}")
        )

    requests, scenarios = {}, []
    for inventory, cap, liquidity in product(inventory_pcts, cap_pcts, liquidity_pcts):
        shares_col = f"shares_{inventory}_{cap}_{liquidity}"
        requests[shares_col] = (
            least(f"most_{inventory}_{cap}", f"liquid_{liquidity}"),
            col(f"budget_{inventory}"),
        )
        scenarios.append(
            struct(
                *(
                    lit(pct).alias(name)
                    for name, pct in zip(SWEEP_COLUMNS, (inventory, cap, liquidity))
                )
            )
        )
    return (
        allocate_in_order(
            order_by_rate(candidates, group_sizes)
            .with_columns(**budgets)
            .with_columns(**caps),
            **requests,
        )
        .rows.select(
            "book_id",
            "predicted_rate",
            posexplode(array(*requests)).alias("case", "allocation_shares"),
        )
        .groupBy("book_id", "case")
        .agg(struct(*outcome()).alias("outcome"))
        .withColumn("case", array(*scenarios)[col("case")])
        .select("book_id", "case.*", "outcome.*")
    )


def _percent_of_inventory(pct: int) -> Column:
    """Return ``pct`` percent of inventory, floored. Uses integers because doubles lose precision on very large books."""
    remainder = col("total_inventory") % 100
    quotient = call_function("div", col("total_inventory"), lit(100))
    return coalesce(
        try_add(try_multiply(quotient, lit(pct)), floor(remainder * pct / 100)),
        lit(MAX_LONG),
    )


def _exact_floor(amount: Column) -> Column:
    """Floor a non-negative double, up to 2**125, to an exact decimal. A plain cast would keep only 17 digits."""
    high = floor(amount / 2.0**62)
    low = floor(amount % 2.0**62)
    return high.cast("decimal(19, 0)") * 2**62 + low
