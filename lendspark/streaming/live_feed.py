"""Micro-batch handlers for the intraday feed: running daily bars and each ticker's current proxy rate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lead,
    lit,
    row_number,
    unix_date,
    unix_seconds,
    when,
)

from lendspark.functions.dates import period_start, utc_date
from lendspark.functions.rolling import forward_fill
from lendspark.operators.market import merge_bars
from lendspark.operators.proxy_rates import RATE_LOOKBACK, with_indicators
from lendspark.operators.skew import GroupSizes, semi_join
from lendspark.operators.versions import current_live_bars
from lendspark.sources.keyed_table import DerivedTable, KeyedTable
from lendspark.sources.store import Store
from lendspark.workspace import materialize

RATE_WINDOW_BARS = RATE_LOOKBACK + 1


def day_bars_table(store: Store) -> DerivedTable:
    """Return the table of daily bars aggregated from the intraday feed."""
    return DerivedTable(
        store, "day_bars", unix_date("bar_date"), ["ticker", "bar_date"]
    )


def update_day_bars(store: Store, deliveries: DataFrame) -> None:
    """Recompute the daily bars affected by a batch, so corrected volumes are replaced rather than double-counted.

    Daily bars are rolled up from the stored ``hour_bars``, so a batch only reads raw bars for the affected hours.
    """
    hour = period_start("bar_ts", 60)
    bars = KeyedTable(store, "bars_by_hour", unix_seconds(hour), current_live_bars)
    if "live_bars" in store:
        # One-time migration for stores whose bars are partitioned by day.
        deliveries = deliveries.unionByName(_live_bars_table(store).read())
        store.drop("live_bars")
    affected_bars = bars.touched_by(bars.upsert(deliveries), "ticker", hour=hour)
    unaggregated_bars = affected_bars.withColumns(
        {"bar_date": utc_date("hour"), "bars": lit(1), "last_ts": col("bar_ts")}
    )
    hour_bars = DerivedTable(
        store, "hour_bars", unix_date("bar_date"), ["ticker", "bar_date", "hour"]
    )
    affected_day_rows = hour_bars.touched_by(
        hour_bars.upsert(merge_bars(unaggregated_bars, *hour_bars.keys)),
        "ticker",
        "bar_date",
    )
    day_bars_table(store).upsert(merge_bars(affected_day_rows, "ticker", "bar_date"))


def update_live_rates(store: Store, deliveries: DataFrame) -> None:
    """Write each ticker's proxy rate as of its latest bar to ``rates``.

    A rate depends on the ticker's most recent bars and on its *anchor*: the close used to forward-fill
    the oldest of them. ``tails`` stores the bars from the anchor onward, so a batch needs no other
    history. A ticker's full history is read only when a correction nulls out its anchor.
    """
    bars = _live_bars_table(store)
    recent_bars = bars.upsert(deliveries).rows
    if "tails" in store:
        previous_rates = store.read("rates")
        recent_bars = materialize(
            _filter_bars_from_anchor(
                current_live_bars(store.read("tails").unionByName(recent_bars)),
                previous_rates,
            )
        )
        rates = materialize(_compute_latest_rates(recent_bars))
        unanchored_rates = rates.filter(col("anchor_ts").isNull()).join(
            previous_rates.dropna(subset="anchor_ts"), "ticker", "left_semi"
        )
        if not unanchored_rates.isEmpty():
            history = semi_join(bars.read(), unanchored_rates.select("ticker"))
            recent_bars = materialize(
                current_live_bars(recent_bars.unionByName(history))
            )
            rates = _compute_latest_rates(recent_bars)
    else:
        rates = _compute_latest_rates(recent_bars)
    store.write(
        "tails", _filter_bars_from_anchor(recent_bars, store.write("rates", rates))
    )


def _live_bars_table(store: Store) -> KeyedTable:
    return KeyedTable(
        store, "live_bars", unix_date(utc_date("bar_ts")), current_live_bars
    )


def _filter_bars_from_anchor(bars: DataFrame, rates: DataFrame) -> DataFrame:
    bars_with_anchor = GroupSizes.measure(bars, ["ticker"]).lookup(
        bars, rates.select("ticker", "anchor_ts")
    )
    return bars_with_anchor.filter(
        col("anchor_ts").isNull() | (col("bar_ts") >= col("anchor_ts"))
    ).drop("anchor_ts")


def _compute_latest_rates(bars: DataFrame) -> DataFrame:
    """Return last_ts, last_close, base_rate and anchor_ts per ticker. anchor_ts is null if the history is too short."""
    # The latest N bars with a close and the latest N without one cover the rate window and its anchor.
    # Spark applies this top-N filter within each task before the shuffle, so a hot ticker causes no skew.
    recency_window = Window.partitionBy("ticker", col("close_price").isNull()).orderBy(
        desc("bar_ts")
    )
    recent_bars = bars.withColumn("from_end", row_number().over(recency_window)).filter(
        col("from_end") <= RATE_WINDOW_BARS
    )
    window = Window.partitionBy("ticker").orderBy("bar_ts")
    filled_bars = recent_bars.select(
        "ticker",
        "bar_ts",
        col("close_price").alias("last_close"),
        forward_fill("close_price", window).alias("close_price"),
        forward_fill(when(col("close_price").isNotNull(), col("bar_ts")), window).alias(
            "priced_at"
        ),
    )
    return (
        with_indicators(filled_bars, window)
        .withColumn("anchor_ts", lag("priced_at", RATE_LOOKBACK).over(window))
        .withColumn("next_ts", lead("bar_ts").over(window))
        .filter(col("next_ts").isNull())
        .select(
            "ticker",
            col("bar_ts").alias("last_ts"),
            "last_close",
            "base_rate",
            "anchor_ts",
        )
    )
