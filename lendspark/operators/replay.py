"""Backtesting of the daily allocation. Each date is an independent book, so all dates run in parallel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, lit, row_number, stack, when

from lendspark.functions.limits import Limits
from lendspark.functions.numeric import total
from lendspark.operators.allocation import allocate, has_usable_volume, outcome
from lendspark.operators.calendar import Calendar
from lendspark.operators.features import rate_date_window
from lendspark.operators.skew import GroupSizes
from lendspark.workspace import materialize

# The inventory is nearly always exhausted within this many of a date's top candidates.
EXPECTED_FUNDED_TICKERS = 100


def allocate_daily_loans(
    rates: DataFrame, calendar: Calendar, limits: Limits = Limits()
) -> DataFrame:
    """Return the funded rows of each date's allocation, with the realized ``next_rate``.

    ``rates`` must include ``avg_daily_volume``. Each date's top candidates are allocated first, because
    Spark can select them without shuffling the rest. Dates with leftover inventory
    are then reallocated from all of their candidates, so the result is exact.
    """
    window = rate_date_window()
    has_next = lead("rate_date").over(window) == calendar.date(
        calendar.position("rate_date") + 1
    )
    candidates = rates.withColumn(
        "next_rate", when(has_next, lead("borrow_rate").over(window))
    )
    candidates = candidates.filter((col("borrow_rate") > 0) & has_usable_volume())

    rank = row_number().over(
        Window.partitionBy("rate_date").orderBy(desc("borrow_rate"), "ticker")
    )
    top_candidates = candidates.withColumn("place", rank).filter(
        col("place") <= EXPECTED_FUNDED_TICKERS
    )
    loans = materialize(
        allocate(top_candidates, GroupSizes(("rate_date",)), limits, rate="borrow_rate")
    )
    is_incomplete = (F.max("place") == EXPECTED_FUNDED_TICKERS) & (
        F.sum("allocation_shares") < limits.total_inventory
    )
    incomplete_dates = Calendar.of(
        loans.groupBy("rate_date")
        .agg(is_incomplete.alias("is_open"))
        .filter("is_open"),
        "rate_date",
    )
    loans = loans.drop("place")
    if incomplete_dates:
        needs_reallocation = incomplete_dates.includes("rate_date")
        reallocated_loans = allocate(
            candidates.filter(needs_reallocation),
            ["rate_date"],
            limits,
            rate="borrow_rate",
        )
        loans = loans.filter(~needs_reallocation).unionByName(reallocated_loans)
    return loans.filter(col("allocation_shares") > 0)


def compute_daily_income(loans: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute each date's expected income and the income realized at the next date's rates."""
    earned_income = total(col("allocation_shares") * col("next_rate")).alias(
        "earned_income"
    )
    totals = loans.groupBy("rate_date").agg(*outcome(rate="borrow_rate"), earned_income)
    daily_income = (
        calendar.table(loans.sparkSession, "rate_date")
        .join(totals, "rate_date", "left")
        .fillna(0)
    )
    has_next = col("rate_date") < calendar.last_date()
    return daily_income.withColumn(
        "earned_income", when(has_next, col("earned_income"))
    )


def compute_loan_changes(loans: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute the orders needed to rebalance from each date's loans to the next date's."""
    shares = col("allocation_shares")
    zero = lit(0).cast("long")
    next_date = calendar.date(calendar.position("rate_date") + 1)
    # Each loan yields two rows: shares_after on its own date and shares_before on the next date.
    stacked_shares = stack(
        lit(2), col("rate_date"), zero, shares, next_date, shares, zero
    )
    return (
        loans.select(
            "ticker", stacked_shares.alias("rate_date", "shares_before", "shares_after")
        )
        .dropna(subset="rate_date")
        .groupBy("rate_date", "ticker")
        .agg(
            F.sum("shares_before").alias("shares_before"),
            F.sum("shares_after").alias("shares_after"),
        )
        .withColumn("share_change", col("shares_after") - col("shares_before"))
        .filter(col("share_change") != 0)
    )


def compare_with_foresight(
    forecasts: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Allocate each date twice: ``model_shares`` using the forecast and ``foresight_shares`` using the actual next rate."""
    df = materialize(forecasts.filter(has_usable_volume()))
    group_sizes = GroupSizes.measure(df, ["rate_date"])
    for rate_col, shares_col in (
        ("predicted_rate", "model_shares"),
        ("next_rate", "foresight_shares"),
    ):
        df = allocate(df, group_sizes, limits, rate=rate_col).select(
            *df.columns, col("allocation_shares").alias(shares_col)
        )
    return df


def foresight_income(allocations: DataFrame) -> DataFrame:
    """Compute each date's realized income for both allocations returned by ``compare_with_foresight``."""
    return allocations.groupBy("rate_date").agg(
        F.sum(col("next_rate") * col("model_shares")).alias("model_income"),
        F.sum(col("next_rate") * col("foresight_shares")).alias("foresight_income"),
    )
