"""Proxy borrow rates derived from close prices, for daily bars, market files and the live feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    least,
    lit,
    unix_micros,
    when,
)

from lendspark.functions.numeric import finite_or_null, relative_change
from lendspark.functions.proxy import (
    MOMENTUM_BARS,
    VOLATILITY_BARS,
    DeterministicNoise,
    base_rate,
)
from lendspark.functions.rolling import lags, row_stddev
from lendspark.operators.calendar import (
    Calendar,
    align_to_calendar,
    calendar_window,
    forward_fill_closes,
    prune_history,
)
from lendspark.operators.features import FEATURE_WINDOW_ROWS, filter_latest_date
from lendspark.operators.series import Series, number_rows
from lendspark.operators.skew import GroupSizes
from lendspark.operators.versions import current_live_bars
from lendspark.workspace import materialize

# Number of preceding closes that a rate depends on, in addition to the current close.
RATE_LOOKBACK = max(VOLATILITY_BARS, MOMENTUM_BARS)
# Number of closes needed for a baseline forecast, which requires a full feature window of rates.
BASELINE_DATES = RATE_LOOKBACK + FEATURE_WINDOW_ROWS
# Most late or corrected bars fall within this many dates. Older ones are still applied, at a higher cost.
LATE_ARRIVAL_DATES = 15


def with_indicators(closes: DataFrame, window: WindowSpec) -> DataFrame:
    """Add bar_return, price_momentum, return_volatility and base_rate to series of forward-filled closes."""
    return with_indicators_from(
        closes, lags("close_price", window, range(RATE_LOOKBACK + 1))
    )


def with_indicators_from(df: DataFrame, recent_closes: Sequence[Column]) -> DataFrame:
    """Add indicators computed from the current close and the ``RATE_LOOKBACK`` preceding closes, given newest first."""
    closes = {f"_close_{lag}": close for lag, close in enumerate(recent_closes)}
    returns = {
        f"_return_{lag}": relative_change(f"_close_{lag}", f"_close_{lag + 1}")
        for lag in range(VOLATILITY_BARS)
    }
    indicators = {
        "bar_return": col("_return_0"),
        "price_momentum": relative_change("_close_0", f"_close_{MOMENTUM_BARS}"),
        "return_volatility": row_stddev([col(name) for name in returns]),
    }
    return (
        df.withColumns(closes)
        .withColumns(returns)
        .withColumns(indicators)
        .withColumn("base_rate", base_rate("return_volatility", "price_momentum"))
        .drop(*closes, *returns)
    )


def compute_daily_indicators(
    bars: DataFrame, calendar: Calendar, forward_fill: bool = True
) -> DataFrame:
    """Compute the indicators and base rate for every ticker and calendar date.

    Missing closes are forward-filled. If ``forward_fill`` is false, every value that depends on one is null.
    """
    return with_indicators(
        (
            forward_fill_closes(bars, calendar)
            if forward_fill
            else align_to_calendar(bars, calendar)
        ),
        calendar_window(),
    )


def compute_daily_rates(
    market: DataFrame,
    calendar: Calendar,
    noise: DeterministicNoise = DeterministicNoise(),
) -> DataFrame:
    """Compute noisy rates from a stored table of current bars, with ``row_no`` ordered by ticker and date.

    Every ticker has one row per date, so row numbers can be derived by numbering only the tickers.
    """
    tickers = number_rows(
        market.select("ticker").distinct(), [], ["ticker"], "ticker_no"
    )
    return (
        compute_daily_indicators(market, calendar)
        .join(tickers, "ticker")
        .select(
            "ticker",
            "bar_date",
            ((col("ticker_no") - 1) * len(calendar) + col("position")).alias("row_no"),
            "base_rate",
            (col("base_rate") + noise.draw("ticker", "bar_date")).alias("borrow_rate"),
        )
    )


def compute_file_rates(
    df: DataFrame,
    noise: DeterministicNoise = DeterministicNoise(),
    extra_cols: Sequence[str] = (),
    edition: str | None = None,
) -> DataFrame:
    """Compute noisy rates within each market file. Series follow line order; ``row_no`` is ordered by ticker and date.

    Files with the same id get independent noise if their ``edition`` differs.
    """
    closes = materialize(
        df.select(
            "file_id", "ticker", "line_no", "bar_date", "close_price", *extra_cols
        )
    )
    file_sizes = GroupSizes.measure(closes, ["file_id"])
    series = Series.of(closes, file_sizes.subdivide(closes, "ticker"), ["line_no"])
    rates = with_base_rates(series).select(
        "file_id", "ticker", "line_no", "bar_date", "base_rate", *extra_cols
    )
    return number_rows(
        rates, file_sizes, ["ticker", "bar_date", "line_no"], "row_no"
    ).select(
        "file_id",
        "ticker",
        "line_no",
        "bar_date",
        "row_no",
        "base_rate",
        (
            col("base_rate") + noise.draw("file_id", "line_no", "ticker", lit(edition))
        ).alias("borrow_rate"),
        *extra_cols,
    )


def build_live_series(deliveries: DataFrame) -> Series:
    """Build a time series of each ticker's current intraday closes. Skewed tickers are split into blocks."""
    closes = current_live_bars(deliveries).select("ticker", "bar_ts", "close_price")
    return Series.of(closes, GroupSizes.measure(deliveries, ["ticker"]), ["bar_ts"])


def with_base_rates(closes: Series) -> DataFrame:
    """Forward-fill each series of closes and return its rows with the indicators and base rate added."""
    return closes.trailing(RATE_LOOKBACK, with_indicators, fill="close_price").rows


def compute_live_rates(
    deliveries: DataFrame, noise: DeterministicNoise = DeterministicNoise()
) -> DataFrame:
    """Compute a noisy rate for every intraday bar."""
    noisy_rate = col("base_rate") + noise.draw("ticker", unix_micros("bar_ts"))
    return with_base_rates(build_live_series(deliveries)).select(
        "ticker", "bar_ts", "base_rate", noisy_rate.alias("borrow_rate")
    )


def find_first_changes(
    deliveries: DataFrame,
    is_applied: Column,
    previous_calendar: Calendar,
    calendar: Calendar,
) -> DataFrame:
    """Find ``first_changed``, the first position at which unapplied deliveries can affect each ticker's rates.

    This is the earlier of the ticker's first new bar and the first new calendar date, which shifts every
    ticker's series. New tickers start at position 1, and unaffected tickers are omitted.
    """
    known_days = set(previous_calendar.days)
    new_date_position = next(
        (index + 1 for index, day in enumerate(calendar.days) if day not in known_days),
        None,
    )
    new_bar_position = calendar.position(F.min(when(~is_applied, col("bar_date"))))
    first_changed = when(
        bool_or(is_applied), least(new_bar_position, lit(new_date_position))
    ).otherwise(1)
    return materialize(
        deliveries.groupBy("ticker").agg(first_changed.alias("first_changed")).dropna()
    )


def recompute_affected_rates(
    bars: DataFrame, calendar: Calendar, first_changes: DataFrame
) -> DataFrame:
    """Recompute rates for each ticker in ``first_changes``, only from its ``first_changed`` position onward."""
    start = greatest(col("first_changed") - RATE_LOOKBACK, lit(1))
    default_start = calendar.start_of_last(LATE_ARRIVAL_DATES + RATE_LOOKBACK)
    pruned_bars = prune_history(
        bars,
        calendar,
        default_start,
        keep_whole=first_changes.filter(start < default_start),
    )
    closes = forward_fill_closes(
        pruned_bars.join(first_changes, "ticker"), calendar, start
    )
    rates = with_indicators(closes, calendar_window()).join(first_changes, "ticker")
    return rates.filter(col("position") >= col("first_changed")).select(
        "ticker", "bar_date", "base_rate"
    )


def compute_baseline_forecast(
    bars: DataFrame, calendar: Calendar, pruned_bars: DataFrame
) -> DataFrame:
    """Use each ticker's latest noise-free proxy rate as its forecast.

    Covers the same tickers and date that a model would score: the latest date on which any
    ticker has a full feature window of rates. That is nearly always the last date, which needs only
    ``pruned_bars``. These must give the same forward-filled closes as ``bars`` on the last ``BASELINE_DATES`` dates.
    """
    latest = materialize(
        _get_scorable_rows(
            forward_fill_closes(
                pruned_bars, calendar, calendar.start_of_last(BASELINE_DATES)
            )
        )
    )
    return (
        filter_latest_date(_get_scorable_rows(forward_fill_closes(bars, calendar)))
        if latest.isEmpty()
        else latest
    )


def _get_scorable_rows(closes: DataFrame) -> DataFrame:
    valid_rate_count = count(finite_or_null("base_rate")).over(
        calendar_window().rowsBetween(1 - FEATURE_WINDOW_ROWS, 0)
    )
    return (
        with_indicators(closes, calendar_window())
        .withColumn("known_rates", valid_rate_count)
        .filter(col("known_rates") == FEATURE_WINDOW_ROWS)
        .select(
            "ticker",
            col("bar_date").alias("rate_date"),
            col("base_rate").alias("predicted_rate"),
        )
    )
