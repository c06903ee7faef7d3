"""Moving-average crossover backtests: hold a long position while the short SMA is above the long SMA.

Signals are lagged by one bar to avoid look-ahead bias. Transaction costs are not modelled.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    inline,
    lag,
    lit,
    log,
    max_by,
    struct,
    try_divide,
    when,
)

from lendspark.functions.dates import utc_date
from lendspark.functions.numeric import relative_change, total
from lendspark.functions.rolling import lags, so_far, row_sum
from lendspark.operators.calendar import calendar_window
from lendspark.operators.series import Series

SHORT_BARS = 5
LONG_BARS = 20
BARS_PER_SUM = 5
# The short SMA must exceed the long SMA by this fraction, so rounding errors don't trigger signals on flat prices.
SIGNAL_MARGIN = 1e-9
NEGLIGIBLE_GROWTH = 1e-300


def long_signal(short_sma_col: str, long_sma_col: str) -> Column:
    """Return 1 when the short SMA is above the long SMA, and 0 otherwise or when either is null."""
    return when(
        col(short_sma_col) - col(long_sma_col) > SIGNAL_MARGIN * F.abs(long_sma_col), 1
    ).otherwise(0)


def with_moving_averages(
    closes: DataFrame, window: WindowSpec, window_sizes: Mapping[str, int]
) -> DataFrame:
    """Add one SMA column per entry in ``window_sizes``; null if any close in its window is missing.

    Long averages are built from partial sums of ``BARS_PER_SUM`` closes, shared across all window sizes.
    """

    def moving_average(size: int) -> Column:
        aligned_size = size - size % BARS_PER_SUM
        partial_sums = lags("_recent_sum", window, range(0, aligned_size, BARS_PER_SUM))
        return (
            row_sum(
                [*partial_sums, *lags("close_price", window, range(aligned_size, size))]
            )
            / size
        )

    sums_df = closes.withColumn(
        "_recent_sum", row_sum(lags("close_price", window, range(BARS_PER_SUM)))
    )
    return sums_df.withColumns(
        {name: moving_average(size) for name, size in window_sizes.items()}
    ).drop("_recent_sum")


def with_crossover_signal(
    closes: DataFrame,
    window: WindowSpec,
    short_bars: int = SHORT_BARS,
    long_bars: int = LONG_BARS,
) -> DataFrame:
    """Add ``sma_short``, ``sma_long`` and ``long_signal`` to forward-filled closes."""
    sma_df = with_moving_averages(
        closes, window, {"sma_short": short_bars, "sma_long": long_bars}
    )
    return sma_df.withColumn("long_signal", long_signal("sma_short", "sma_long"))


def run_daily_backtest(
    closes: DataFrame, short_bars: int = SHORT_BARS, long_bars: int = LONG_BARS
) -> DataFrame:
    """Compute the signal, strategy return and cumulative growth from closes forward-filled over the calendar."""
    window = calendar_window()
    # Adding 0.0 normalizes the -0.0 produced when the price falls and no position is held.
    strategy_return = (
        lag("long_signal").over(window)
        * relative_change(*lags("close_price", window, (0, 1)))
        + 0.0
    )
    return (
        with_crossover_signal(closes, window, short_bars, long_bars)
        .withColumn("strategy_return", strategy_return)
        .withColumn(
            "growth",
            F.product(1 + coalesce("strategy_return", lit(0.0))).over(so_far(window)),
        )
        .select(
            "ticker",
            "bar_date",
            "sma_short",
            "sma_long",
            "long_signal",
            "strategy_return",
            "growth",
        )
    )


def sweep_windows(
    closes: DataFrame,
    short_sizes: Sequence[int] = (5, 10),
    long_sizes: Sequence[int] = (20, 50, 100),
) -> DataFrame:
    """Return final growth, entry count, days long and maximum drawdown per ticker and pair of window sizes.

    All pairs are evaluated as columns in a single pass, so they share one sort and each SMA is computed once.
    """
    window = calendar_window()
    pairs = {
        f"{short}_{long}": (short, long)
        for short, long in product(short_sizes, long_sizes)
    }
    signals = {
        f"signal_{pair}": long_signal(f"mean_{short}", f"mean_{long}")
        for pair, (short, long) in pairs.items()
    }
    factors = {
        f"factor_{pair}": _growth_factor(f"signal_{pair}", window) for pair in pairs
    }
    entries = {f"enters_{pair}": _is_entry(f"signal_{pair}", window) for pair in pairs}
    equity_curves = (
        with_moving_averages(
            closes,
            window,
            {f"mean_{size}": size for size in (*short_sizes, *long_sizes)},
        )
        .withColumns(signals)
        .withColumns(factors | entries)
        .withColumns(
            {
                f"growth_{pair}": F.product(f"factor_{pair}").over(so_far(window))
                for pair in pairs
            }
        )
        .withColumns(
            {
                f"peak_{pair}": F.max(f"growth_{pair}").over(so_far(window))
                for pair in pairs
            }
        )
    )
    results = [
        struct(
            lit(short).alias("short_window"),
            lit(long).alias("long_window"),
            max_by(f"growth_{pair}", "position").alias("final_growth"),
            count_if(f"enters_{pair}").alias("entries"),
            F.sum(f"signal_{pair}").alias("days_long"),
            F.max(1 - col(f"growth_{pair}") / col(f"peak_{pair}")).alias(
                "max_drawdown"
            ),
        )
        for pair, (short, long) in pairs.items()
    ]
    return (
        equity_curves.groupBy("ticker")
        .agg(array(*results).alias("results"))
        .select("ticker", inline("results"))
    )


def run_live_backtest(
    closes: Series, short_bars: int = SHORT_BARS, long_bars: int = LONG_BARS
) -> DataFrame:
    """Return bar count, entry count and cumulative growth per ticker and UTC date from intraday closes.

    Growth is accumulated as a sum of logarithms, with counts of zero and negative factors. Unlike
    partial products over very long series, these can be aggregated in any order without overflow.
    """

    def with_factors_and_entries(df: DataFrame, window: WindowSpec) -> DataFrame:
        columns = {
            "factor": _growth_factor("long_signal", window),
            "enters": _is_entry("long_signal", window),
        }
        return with_crossover_signal(df, window, short_bars, long_bars).withColumns(
            columns
        )

    factors_df = closes.trailing(
        max(short_bars, long_bars), with_factors_and_entries, fill="close_price"
    ).rows
    daily_df = factors_df.groupBy("ticker", utc_date("bar_ts").alias("bar_date")).agg(
        count("*").alias("bars"),
        count_if("enters").alias("entries"),
        total(log(F.abs("factor"))).alias("log_growth"),
        count_if(col("factor") == 0).alias("wipeouts"),
        count_if(col("factor") < 0).alias("sign_changes"),
    )
    cumulative_window = so_far(Window.partitionBy("ticker").orderBy("bar_date"))
    magnitude = exp(F.sum("log_growth").over(cumulative_window))
    growth = (
        when(
            (F.sum("wipeouts").over(cumulative_window) > 0)
            | (magnitude < NEGLIGIBLE_GROWTH),
            0.0,
        )
        .when(F.sum("sign_changes").over(cumulative_window) % 2 == 1, -magnitude)
        .otherwise(magnitude)
    )
    return daily_df.select(
        "ticker", "bar_date", "bars", "entries", growth.alias("growth")
    )


def _growth_factor(signal_col: str, window: WindowSpec) -> Column:
    price_ratio = try_divide("close_price", lag("close_price").over(window))
    return coalesce(when(lag(signal_col).over(window) == 1, price_ratio), lit(1.0))


def _is_entry(signal_col: str, window: WindowSpec) -> Column:
    return col(signal_col) > lag(signal_col).over(window)
