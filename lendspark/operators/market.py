"""Select, summarize and resample market bars. Inputs are the current versions of the bars unless stated otherwise."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    trunc,
    when,
)

from lendspark.functions.dates import period_start, utc_date
from lendspark.functions.numeric import last_known
from lendspark.operators.calendar import Calendar
from lendspark.operators.series import number_rows
from lendspark.operators.skew import GroupSizes

DEFAULT_PERIOD_MONTHS = 12
# Large enough to cover any price history, but small enough to avoid overflow in date arithmetic.
MAX_PERIOD_MONTHS = 12 * 100_000
DAILY = "1d"
INTERVAL_UNITS = {"1wk": "week", "1mo": "month"}


def is_within_period(latest_date: Column, months: Column | int) -> Column:
    """Return whether ``bar_date`` is after ``latest_date`` minus the given number of calendar months."""
    clamped_months = greatest(least(lit(months), lit(MAX_PERIOD_MONTHS)), lit(0))
    return col("bar_date") > add_months(latest_date, -clamped_months)


def resolve_requests(requests: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Apply defaults to each request, then deduplicate and sort its ``tickers``, dropping nulls."""
    default_tickers = watchlist.agg(collect_set("ticker")).scalar()
    return requests.withColumn("tickers", coalesce("tickers", default_tickers)).select(
        "request_id",
        sort_array(array_except("tickers", array(lit(None).cast("string")))).alias(
            "tickers"
        ),
        coalesce("period_months", lit(DEFAULT_PERIOD_MONTHS)).alias("period_months"),
    )


def select_requested_bars(
    requests: DataFrame, bars: DataFrame, latest_date: Column
) -> DataFrame:
    """Return the bars for each resolved request, with the ticker's list index (``slot``) and the list size (``width``)."""
    requested_tickers = requests.withColumn("width", size("tickers")).select(
        "request_id",
        "period_months",
        "width",
        posexplode("tickers").alias("slot", "ticker"),
    )
    matched_df = GroupSizes.measure(requested_tickers, ["ticker"]).lookup(
        requested_tickers, bars, "inner"
    )
    return matched_df.filter(
        is_within_period(latest_date, col("period_months"))
    ).select(
        "request_id", "width", "slot", "ticker", "bar_date", "close_price", "volume"
    )


def backfill(market: DataFrame, archive: DataFrame) -> DataFrame:
    """Upsert priced archive bars into a market table where the row is missing or its close is null.

    ``action`` and ``file_id`` record each row's lineage. Upserted rows have a close, so the
    merge is idempotent.
    """
    value_cols = ["close_price", "volume", "file_id"]
    updates_df = archive.select(
        "ticker", "bar_date", struct(*value_cols).alias("offer")
    )
    should_backfill = col("close_price").isNull() & col("offer").isNotNull()
    action = (
        when(col("action").isNull(), "inserted")
        .when(should_backfill, "repaired")
        .otherwise(col("action"))
    )
    merged_cols = {
        name: when(should_backfill, col("offer")[name]).otherwise(col(name))
        for name in value_cols
    }
    return (
        market.join(updates_df, ["ticker", "bar_date"], "full")
        .withColumns({**merged_cols, "action": action})
        .drop("offer")
    )


def compute_ticker_coverage(bars: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each ticker's alphabetical rank, bar counts, priced date range and number of missing dates in that range."""
    priced_date = when(col("close_price").isNotNull(), col("bar_date"))
    coverage_df = bars.groupBy("ticker").agg(
        count("*").alias("bars"),
        count("close_price").alias("priced_bars"),
        F.min(priced_date).alias("first_date"),
        F.max(priced_date).alias("last_date"),
    )
    missing_count = (
        calendar.position("last_date")
        - calendar.position("first_date")
        + 1
        - col("priced_bars")
    )
    return number_rows(coverage_df, [], ["ticker"], "ticker_no").select(
        "ticker",
        "ticker_no",
        "bars",
        "priced_bars",
        "first_date",
        "last_date",
        missing_count.alias("missing_dates"),
    )


def resample_daily(
    bars: DataFrame, intervals: Sequence[str] = tuple(INTERVAL_UNITS)
) -> DataFrame:
    """Resample daily bars to weekly (``1wk``) and monthly (``1mo``) bars with a single shuffle."""

    def period_struct(interval: str) -> Column:
        start = trunc("bar_date", INTERVAL_UNITS[interval])
        return struct(lit(interval).alias("bar_interval"), start.alias("period_start"))

    exploded_df = bars.repartition("ticker").select(
        "*", inline(array(*map(period_struct, intervals)))
    )
    return exploded_df.groupBy("bar_interval", "ticker", "period_start").agg(
        *_bar_aggregates("bar_date")
    )


def resample_to_interval(bars: DataFrame, interval: str) -> DataFrame:
    """Resample daily bars to weekly (``1wk``) or monthly (``1mo``), dated by period start; ``1d`` is a no-op.

    Every column except bar_date, close_price and volume is a grouping key.
    """
    if interval == DAILY:
        return bars
    if interval not in INTERVAL_UNITS:
        raise ValueError(
            f"the interval must be one of {', '.join([DAILY, *INTERVAL_UNITS])}, not {interval}"
        )
    key_cols = bars.drop("bar_date", "close_price", "volume").columns
    periods_df = bars.withColumnRenamed("bar_date", "day").withColumn(
        "bar_date", trunc("day", INTERVAL_UNITS[interval])
    )
    return (
        periods_df.groupBy(*key_cols, "bar_date")
        .agg(*_bar_aggregates("day"))
        .select(*bars.columns)
    )


def resample_live(bars: DataFrame, minutes: Sequence[int] = (5, 60)) -> DataFrame:
    """Resample irregular intraday bars to each interval in ``minutes``, rolling up longer bars from shorter ones."""

    def downsample(df: DataFrame, interval: int) -> DataFrame:
        by_period = df.groupBy(
            "ticker", period_start("period_start", interval).alias("period_start")
        )
        return by_period.agg(*_bar_aggregates("period_start", bars=F.sum("bars")))

    base_interval = math.gcd(*minutes)
    base_bars = downsample(
        bars.withColumns({"period_start": col("bar_ts"), "bars": lit(1)}), base_interval
    )
    resampled_dfs = (
        (
            base_bars if interval == base_interval else downsample(base_bars, interval)
        ).select(lit(interval).alias("interval_minutes"), "*")
        for interval in minutes
    )
    return reduce(DataFrame.unionByName, resampled_dfs)


def day_bars(live_bars: DataFrame) -> DataFrame:
    """Aggregate intraday bars into one bar per ticker and UTC date."""
    by_day = live_bars.groupBy("ticker", utc_date("bar_ts").alias("bar_date"))
    return by_day.agg(*_bar_aggregates("bar_ts"), F.max("bar_ts").alias("last_ts"))


def merge_bars(partial_bars: DataFrame, *keys: str) -> DataFrame:
    """Merge partial aggregates, each with a ``bars`` count and a ``last_ts``, into one bar per key."""
    return partial_bars.groupBy(*keys).agg(
        *_bar_aggregates("last_ts", F.sum("bars")), F.max("last_ts").alias("last_ts")
    )


def _bar_aggregates(time_col: str, bars: Column | None = None) -> list[Column]:
    return [
        last_known("close_price", time_col).alias("close_price"),
        F.sum("volume").alias("volume"),
        (count("*") if bars is None else bars).alias("bars"),
    ]
