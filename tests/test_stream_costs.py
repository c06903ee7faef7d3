"""Tests that a small micro-batch scans about the same number of rows when the stored state grows tenfold."""

from functools import partial

import pytest
from pyspark.ml.feature import SQLTransformer

from lendspark.functions.limits import Limits
from lendspark.sources.store import Store
from lendspark.streaming import allocations, features, live_feed, trade_risk
from lendspark.workspace import configured
from tests.support import rows_scanned


def book_submissions(spark, size):
    """Return a handler, books of ten candidates, and a rate update for one candidate in each of five books."""
    settings_df = spark.range(4_000 * size).selectExpr(
        "id AS book_id", "1000L AS total_inventory", "0.2d AS cap_fraction", "0.05d AS liquidity_fraction"
    )
    columns = "id div 10 AS book_id", "string(id % 10) AS ticker", "1e6 AS avg_daily_volume"
    initial_df = spark.range(40_000 * size).selectExpr(*columns, "0.01d predicted_rate", "timestamp_seconds(0) submitted_at")
    update_df = spark.range(0, 40_000 * size, 8_000 * size)
    update_df = update_df.selectExpr(*columns, "0.02d predicted_rate", "timestamp_seconds(1) submitted_at")
    return partial(allocations.reallocate_books, settings=settings_df), initial_df, update_df


def rates_and_bars(spark, size):
    """Return a handler, a history up to a fixed date, and the next date's batch, which includes a new ticker."""

    def make_batch(start, end, ticker_expr):
        date_expr = "date'2025-06-20' - int(floor(id / 50))"
        return spark.range(start, end).selectExpr(
            *(f"string({ticker_expr}) AS ticker", f"{date_expr} AS rate_date", f"{date_expr} AS bar_date", "sin(id) AS borrow_rate"),
            *("1d AS close_price", "100L AS volume"),
            *("timestamp_seconds(0) loaded_at", "timestamp_seconds(0) fetched_at"),
        )

    model = SQLTransformer(statement="SELECT *, momentum AS predicted_rate FROM __THIS__")
    handler = partial(allocations.refresh_model_allocations, model=model, limits=Limits())
    return handler, make_batch(0, 3_000 * size, "id % 50"), make_batch(-50, 0, "-id")


def rate_loads(spark, size):
    """Return the feature table handler and the rate columns of the `rates_and_bars` batches."""
    _, *batches = rates_and_bars(spark, size)
    columns = "ticker", "rate_date", "borrow_rate", "loaded_at"
    return features.update_features, *(df.select(*columns) for df in batches)


def live_bars(spark, size):
    """Return a handler, one bar per second since midnight, and a batch of corrections to the last few bars."""
    columns = "string(id % 20) AS ticker", "timestamp_seconds(id) AS bar_ts", "1d AS close_price", "5L AS volume"
    initial_df = spark.range(7_200 * size).selectExpr(*columns, "timestamp_seconds(id) AS fetched_at")
    update_df = spark.range(7_200 * size - 15, 7_200 * size).selectExpr(*columns, "timestamp_seconds(id + 15) fetched_at")
    return live_feed.update_day_bars, initial_df, update_df


def trade_forms(spark, size):
    """Return a handler, trade plans for a month's first days, and a few new and duplicate plans on the last of them."""
    numeric_columns = "capital risk_pct entry_price stop_price target_price commission slippage_pct".split()
    columns = "id AS trade_id", "id % 50 AS account_id", "'A' AS ticker", "timestamp_seconds(id * 27) AS planned_at"
    columns += "1L AS shares", *(f"1d AS {name}" for name in numeric_columns)
    end = 6_400 * size - 10
    initial_df, update_df = spark.range(end), spark.range(end - 3, end + 3)
    return trade_risk.log_trades, initial_df.selectExpr(*columns), update_df.selectExpr(*columns)


@pytest.mark.parametrize("feed", [book_submissions, rates_and_bars, rate_loads, live_bars, trade_forms])
def test_micro_batch_scan_does_not_scale_with_state_size(spark, tmp_path, feed):
    def count_scanned_rows(size):
        handler, initial_df, update_df = feed(spark, size)
        store = Store(spark, str(tmp_path / str(size)))
        with configured(spark, {allocations.BOOK_BUCKETS_KEY: 2}), store.transaction():
            handler(store, initial_df)
        with rows_scanned(spark) as row_counts, store.transaction():
            handler(store, update_df)
        return sum(row_counts)

    assert 0 < count_scanned_rows(10) < 1.5 * count_scanned_rows(1)
