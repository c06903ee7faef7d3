"""Joint allocation across books that share each ticker's liquidity.

With limits on both books and tickers this is a transportation problem, and greedy allocation by
rate can lose half the income. It is solved here with dual prices. Each ticker and each book has a
per-share price, set just high enough to keep its candidates' demand within its limit. A candidate's
demand rises from the previous iteration while its rate exceeds the sum of the two prices, and falls
otherwise. Updating all ticker prices and then all book prices is one iteration of the proximal point
method (Rockafellar, 1976), and each update is a sort within groups.

By linear-programming duality, any prices also give an upper bound on the optimal income. This gives
the search its stopping criterion: it ends when an integer allocation provably reaches the target.
"""

import logging
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    min_by,
    stack,
    try_divide,
    when,
)

from lendspark.functions.numeric import total
from lendspark.functions.running import running_sum
from lendspark.operators.allocation import allocate_in_order, with_caps
from lendspark.operators.books import market_limit
from lendspark.operators.rounding import binary_fraction, round_preserving_totals
from lendspark.operators.series import Series, descending_key
from lendspark.operators.skew import GroupSizes
from lendspark.workspace import materialize_as_table, materialize

TARGET_SHARE = 0.99
# The search has stalled when STALL_STEPS iterations shrink the duality gap by less than the fraction STALL_GAIN.
STALL_STEPS, STALL_GAIN = 30, 0.001
# Demand ramps from zero to the cap over a price band, sized as a fraction of the rate. A narrow band
# converges in a few iterations on easy cases; widening it lets prices move further on hard ones.
FIRST_BAND = 0.25
BAND_GROWTH = 1.3
WIDEST_BAND = 1.0
SMALLEST_RATE = 1e-100
# Relative tolerance, so that rounding errors do not make demand exactly at a limit count as exceeding it.
SLACK = 1e-9
# Number of fractional bits that are significant at this tolerance.
MOST_DIGITS = 30

log = logging.getLogger(__name__)


class SearchStalledError(RuntimeError):
    """Raised when the prices stop improving before an allocation is proved to reach its target."""


@dataclass(frozen=True)
class JointAllocation:
    """The allocated rows, their income, and an upper bound on the income of any allocation."""

    rows: DataFrame
    income: float
    income_bound: float
    steps: int


@dataclass(frozen=True)
class _ConstraintSide:
    """Book or ticker constraints: the group sizes and the names of the limit, price and counterpart key columns."""

    groups: GroupSizes
    limit: str
    price: str
    counterpart: str


def allocate_jointly(
    candidates: DataFrame,
    books: GroupSizes,
    target_share: float = TARGET_SHARE,
    accept_unproved: bool = False,
) -> JointAllocation:
    """Allocate whole shares to screened candidates within all limits, earning at least ``target_share`` of the optimum.

    Raises ``SearchStalledError`` if the search stalls before that is proved. With ``accept_unproved``, returns the
    last allocation instead. It satisfies every limit, and its income and bound show how close to optimal it is.
    """
    capped = materialize(with_caps(candidates))
    ticker_sizes = GroupSizes.measure(capped, ["ticker"])
    sides = (
        _ConstraintSide(ticker_sizes, "market_limit", "ticker_price", "book_id"),
        _ConstraintSide(books, "total_inventory", "book_price", "ticker"),
    )
    candidates_with_limits = materialize(
        ticker_sizes.lookup(
            capped, capped.groupBy("ticker").agg(market_limit()), "inner"
        )
        .select(
            "book_id",
            "ticker",
            "predicted_rate",
            "cap_shares",
            "total_inventory",
            "market_limit",
        )
        .withColumn("room", least("cap_shares", "total_inventory", "market_limit"))
    )
    is_eligible = (col("predicted_rate") > 0) & (col("room") > 0)
    state = candidates_with_limits.filter(is_eligible).withColumns(
        {"shares": col("room") / 2, "book_price": lit(0.0)}
    )

    upper_bound = float("inf")
    band_width = FIRST_BAND
    duality_gaps = []
    for step in count(1):
        band = band_width * greatest("predicted_rate", lit(SMALLEST_RATE))
        state = materialize(_with_clearing_prices(state, sides[0], band))
        state = materialize_as_table(
            _with_clearing_prices(state, sides[1], band).withColumn(
                "shares", _demand(band)
            )
        )
        feasible_income, step_bound = _compute_income_bounds(state)
        upper_bound = min(upper_bound, step_bound)
        band_width = min(WIDEST_BAND, band_width * BAND_GROWTH)
        duality_gaps.append(max(upper_bound - feasible_income, SLACK * upper_bound))
        stalled = step > STALL_STEPS and not min(duality_gaps) < (1 - STALL_GAIN) * min(
            duality_gaps[:-STALL_STEPS]
        )
        if feasible_income >= target_share * upper_bound or stalled:
            allocation, income = _round_to_whole_shares(
                state,
                sides,
                target_share * (feasible_income if stalled else upper_bound),
            )
            if income >= target_share * upper_bound:
                break
            if stalled:
                message = f"the search stalled at an income of {income:g}, and no allocation exceeds {upper_bound:g}"
                if not accept_unproved:
                    raise SearchStalledError(message)
                log.warning(message)
                break
    all_candidates = allocation.unionByName(
        candidates_with_limits.filter(~is_eligible), allowMissingColumns=True
    )
    shares = coalesce("shares", lit(0)).alias("allocation_shares")
    result = all_candidates.select(
        "book_id", "ticker", "predicted_rate", "cap_shares", shares
    )
    return JointAllocation(result, income, upper_bound, step)


def _margin() -> Column:
    return col("predicted_rate") - col("ticker_price") - col("book_price")


def _demand(band: Column) -> Column:
    return least(
        greatest(col("shares") + col("room") * _margin() / band, lit(0)), "room"
    )


def _with_clearing_prices(
    state: DataFrame, side: _ConstraintSide, band: Column
) -> DataFrame:
    """Set each group's price to the lowest value at which its demand is within its limit.

    Demand is piecewise linear: as the price falls, a candidate's demand starts rising at one breakpoint and stops
    at another. Running sums over a group's breakpoints give the segment of total demand below each one.
    """
    keys = side.groups.keys
    ramp_start = _margin() + band * col("shares") / col("room")
    slope = col("room") / band
    breakpoint_cols = stack(lit(2), ramp_start, slope, ramp_start - band, -slope).alias(
        "kink", "bend"
    )
    breakpoints = state.withColumn(side.price, lit(0.0)).select(
        *keys, side.counterpart, side.limit, breakpoint_cols
    )
    sorted_breakpoints = Series.of(
        breakpoints.filter(col("kink") > 0),
        side.groups,
        [descending_key("kink"), side.counterpart, "bend"],
    )
    segments = sorted_breakpoints.running(
        slope=running_sum("bend"), height=running_sum(col("bend") * col("kink"))
    ).rows

    limit = col(side.limit) * (1 + SLACK)
    is_feasible = col("height") - col("slope") * col("kink") <= limit
    price_at_limit = when(col("slope") > 0, (col("height") - limit) / col("slope"))
    feasible_price = when(is_feasible, col("kink"))
    infeasible_price = when(~is_feasible, col("kink"))
    price = least(
        greatest(
            min_by(price_at_limit, feasible_price), F.max(infeasible_price), lit(0)
        ),
        F.min(feasible_price),
    )
    prices = segments.groupBy(*keys).agg(price.alias(side.price))
    return side.groups.lookup(state.drop(side.price), prices).fillna({side.price: 0.0})


def _compute_income_bounds(state: DataFrame) -> tuple[float, float]:
    """Return the income after scaling down over-allocated tickers, and the dual bound at the current prices."""
    scale_factor = least(try_divide(F.max("market_limit"), F.sum("shares")), lit(1))
    surplus = F.sum(col("room") * greatest(_margin(), lit(0)))
    ticker_totals = state.groupBy("ticker").agg(
        (scale_factor * F.sum(col("predicted_rate") * col("shares"))).alias("income"),
        (F.max(col("market_limit") * col("ticker_price")) + surplus).alias("bound"),
    )
    book_totals = state.groupBy("book_id").agg(
        F.max(col("total_inventory") * col("book_price")).alias("bound")
    )
    return (
        ticker_totals.unionByName(book_totals, allowMissingColumns=True)
        .agg(total("income"), total("bound"))
        .first()
    )


def _round_to_whole_shares(
    state: DataFrame, sides: tuple[_ConstraintSide, ...], target_income: float
) -> tuple[DataFrame, float]:
    """Round to whole shares within all limits, and return the allocation and its income.

    Rounding up and then enforcing the limits reaches ``target_income`` unless books are so small that single
    shares matter. In that case the loans are rounded jointly, using the fewest fractional bits that reach it.
    """

    def finalize_allocation(rounded: DataFrame) -> tuple[DataFrame, float]:
        allocation = materialize(_enforce_limits(rounded, sides))
        return (
            allocation,
            allocation.agg(total(col("predicted_rate") * shares)).first()[0],
        )

    shares = col("shares")
    allocation, income = finalize_allocation(
        state.withColumn("shares", ceil(shares * (1 - 2 * SLACK)))
    )
    if income >= target_income:
        return allocation, income
    demand = state.groupBy("ticker").agg(F.sum(shares).alias("demand"))
    scale_factor = least(try_divide("market_limit", "demand"), lit(1))
    loans = materialize(
        sides[0]
        .groups.lookup(state, demand, "inner")
        .withColumn("shares", scale_factor * shares)
    )
    precisions = range(1, MOST_DIGITS + 1)
    truncated_shares = (
        floor(shares) + binary_fraction(shares, bits) / 2**bits for bits in precisions
    )
    incomes = loans.agg(
        *(total(col("predicted_rate") * column) for column in truncated_shares)
    ).first()
    sufficient_precisions = [
        bits
        for bits, truncated_income in zip(precisions, incomes)
        if truncated_income >= target_income
    ]
    return (
        finalize_allocation(round_preserving_totals(loans, sufficient_precisions[0]))
        if sufficient_precisions
        else (allocation, income)
    )


def _enforce_limits(df: DataFrame, sides: tuple[_ConstraintSide, ...]) -> DataFrame:
    """Reduce allocations, lowest rates first, using integer arithmetic so that every limit holds exactly."""
    for side in sides:
        sorted_by_rate = Series.of(
            df, side.groups, [descending_key("predicted_rate"), side.counterpart]
        )
        allocated = allocate_in_order(
            sorted_by_rate, granted=(least("shares", "room"), col(side.limit))
        )
        df = allocated.rows.drop("shares").withColumnRenamed("granted", "shares")
    return df
