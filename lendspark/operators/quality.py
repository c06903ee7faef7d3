"""Data quality checks for the price feeds: invalid bars, restatements, gaps, reconciliation and latency."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    equal_null,
    hll_sketch_agg,
    hll_sketch_estimate,
    lag,
    lead,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from lendspark.functions.dates import period_start
from lendspark.functions.metrics import quantiles
from lendspark.functions.numeric import finite_or_null, relative_change
from lendspark.functions.running import running_count
from lendspark.operators.calendar import Calendar, calendar_window
from lendspark.operators.market import day_bars
from lendspark.operators.series import Series
from lendspark.operators.skew import GroupSizes
from lendspark.workspace import materialize

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
SKETCH_BITS = 14


def with_rule_violations(bars: DataFrame) -> DataFrame:
    """Add ``reasons``, the validation rules that each current daily bar violates. Comparisons with null are not violations."""
    close, high, low, volume = map(
        col, ("close_price", "high_price", "low_price", "volume")
    )
    rules = {
        "missing_close": close.isNull(),
        "non_positive_close": close <= 0,
        "missing_volume": volume.isNull(),
        "negative_volume": volume < 0,
        "crossed_range": high < low,
        "close_outside_range": (close > high) | (close < low),
    }
    reasons = array(*(when(is_violated, name) for name, is_violated in rules.items()))
    return bars.withColumn("reasons", array_compact(reasons))


def find_restatements(deliveries: DataFrame) -> DataFrame:
    """Return every delivery that changed a daily bar's close or volume."""
    versions = deliveries.groupBy("ticker", "bar_date", "fetched_at").agg(
        F.max(finite_or_null("close_price")).alias("new_close"),
        F.max("volume").alias("new_volume"),
    )

    def with_previous_values(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                f"old_{name}": lag(f"new_{name}").over(window)
                for name in ("close", "volume")
            }
        )

    group_sizes = GroupSizes.measure(deliveries, ["ticker"]).subdivide(
        deliveries, "bar_date"
    )
    history = (
        Series.of(versions, group_sizes, ["fetched_at"])
        .trailing(1, with_previous_values)
        .running(version_no=running_count())
    )
    is_unchanged = equal_null("old_close", "new_close") & equal_null(
        "old_volume", "new_volume"
    )
    return history.rows.filter((col("version_no") > 1) & ~is_unchanged).select(
        "ticker",
        "bar_date",
        "fetched_at",
        col("version_no").cast("int"),
        "old_close",
        "new_close",
        "old_volume",
        "new_volume",
        try_divide("new_close", "old_close").alias("close_ratio"),
    )


def find_price_gaps(bars: DataFrame, calendar: Calendar) -> DataFrame:
    """Find runs of market dates with no close by comparing the positions of each ticker's consecutive priced bars."""
    priced_bars = bars.dropna(subset="close_price").withColumn(
        "position", calendar.position("bar_date")
    )
    bars_with_next = priced_bars.withColumns(
        {
            "resumes_at": lead("position", 1, len(calendar) + 1).over(
                calendar_window()
            ),
            "close_after": lead("close_price").over(calendar_window()),
        }
    )
    return bars_with_next.select(
        "ticker",
        calendar.date(col("position") + 1).alias("gap_start"),
        calendar.date(col("resumes_at") - 1).alias("gap_end"),
        (col("resumes_at") - col("position") - 1).alias("gap_dates"),
        col("close_price").alias("close_before"),
        "close_after",
    ).filter(col("gap_dates") > 0)


def reconcile_closes(live_bars: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Compare the live feed's last close of each day with the vendor's daily close, on dates that have live prices."""
    last_closes = day_bars(live_bars.dropna(subset="close_price"))
    live_closes = materialize(
        last_closes.select("ticker", "bar_date", col("close_price").alias("live_close"))
    )
    bars_on_live_dates = daily_bars.filter(
        Calendar.of(live_closes, "bar_date").includes("bar_date")
    )
    daily_closes = bars_on_live_dates.select(
        "ticker", "bar_date", col("close_price").alias("daily_close")
    ).dropna()
    coverage = when(col("daily_close").isNull(), "live_only").when(
        col("live_close").isNull(), "daily_only"
    )
    return live_closes.join(daily_closes, ["ticker", "bar_date"], "full").select(
        "ticker",
        "bar_date",
        coverage.otherwise("both").alias("coverage"),
        "live_close",
        "daily_close",
        relative_change("live_close", "daily_close").alias("close_gap"),
    )


def compute_hourly_activity(deliveries: DataFrame) -> DataFrame:
    """Aggregate the live feed by UTC hour: delivery count, approximate distinct counts and delay percentiles in seconds."""
    delay_seconds = (unix_micros("fetched_at") - unix_micros("bar_ts")) / 1_000_000
    distinct_keys = {
        "active_tickers": xxhash64("ticker"),
        "distinct_bars": xxhash64("ticker", "bar_ts"),
    }
    return deliveries.groupBy(period_start("bar_ts", 60).alias("hour_start")).agg(
        count("*").alias("deliveries"),
        *(
            hll_sketch_estimate(hll_sketch_agg(key, SKETCH_BITS)).alias(name)
            for name, key in distinct_keys.items()
        ),
        *quantiles(delay_seconds, {"delay_p50": 0.5, "delay_p99": 0.99}),
    )
