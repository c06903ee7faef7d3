"""Tests for proxy rates and features: worked examples, parity with pandas, and nightly incremental updates."""

from datetime import date

import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, corr, kurtosis, lit, skewness, stddev

from lendspark.functions.proxy import DeterministicNoise
from lendspark.plans import (
    desk,
    desk_sql,
    features,
    features_sql,
    rates,
    rates_sql,
    steps,
)
from lendspark.plans.inputs_sql import CURRENT_BARS, DAILY_INDICATORS
from lendspark.sources.store import Store
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    deliver,
    make_timestamp,
    run_sql,
)


def bars(ticker, closes, start=0, fetched=None):
    """Build bars for consecutive days, each fetched on its bar date unless the `fetched` day offset is given."""
    return [
        {
            "ticker": ticker,
            "bar_date": day(offset),
            "close_price": close,
            "volume": 1000,
            "fetched_at": make_timestamp(offset if fetched is None else fetched),
        }
        for offset, close in enumerate(closes, start)
    ]


def make_rate_rows(ticker, day_offsets):
    return [
        (ticker, day(offset), offset**2 / 1e6, make_timestamp())
        for offset in day_offsets
    ]


def make_oscillating_prices(count):
    return [100.0 + i * 7 % 11 for i in range(count)]


def test_rates_for_flat_and_steadily_rising_prices(spark, tmp_path):
    data_dir = deliver(
        tmp_path,
        "daily_bars",
        bars("FLAT", [0.1] * 12) + bars("UP", [1.01**i for i in range(12)]),
    )
    rows = (
        steps.borrow_rates(spark, data_dir, noise=DeterministicNoise(noise_sd=0.0))
        .orderBy("ticker", "bar_date")
        .collect()
    )
    rising_rate = pytest.approx(0.03 * (1.01**5 - 1))
    assert [row.borrow_rate for row in rows] == [None] * 10 + [0.0] * 2 + [
        None
    ] * 10 + [rising_rate] * 2


def test_return_is_zero_for_forward_filled_gap_and_null_after_zero_close(
    spark, tmp_path
):
    data_dir = deliver(
        tmp_path,
        "daily_bars",
        bars("GAP", [100.0, None, 110.0]) + bars("ZERO", [0.0, 5.0, 0.0]),
    )
    rows = (
        rates.price_indicators(spark, data_dir).orderBy("ticker", "bar_date").collect()
    )
    assert [row.daily_return for row in rows] == [
        None,
        0.0,
        pytest.approx(0.1),
        None,
        None,
        -1.0,
    ]
    unfilled_rows = (
        rates.price_indicators(spark, data_dir, fill=False)
        .where("ticker = 'GAP'")
        .collect()
    )
    assert [row.daily_return for row in unfilled_rows] == [None] * 3


def test_indicators_match_pandas_on_wide_table(spark, small_data):
    closes = (
        run_sql(small_data, CURRENT_BARS)
        .to_pandas()
        .pivot(index="bar_date", columns="ticker", values="close_price")
    )
    closes = closes.ffill()
    divisors = closes.mask(closes == 0)
    actual = (
        rates.price_indicators(spark, small_data)
        .toPandas()
        .pivot(index="bar_date", columns="ticker")
    )
    pd.testing.assert_frame_equal(
        actual["price_momentum"], closes / divisors.shift(5) - 1
    )
    pd.testing.assert_frame_equal(
        actual["return_volatility"],
        (closes / divisors.shift(1)).rolling(10).std(),
        atol=1e-7,
    )


def test_noise_is_standard_normal_and_uncorrelated_for_adjacent_keys(spark):
    noise = DeterministicNoise(noise_sd=1.0)
    draws_df = spark.range(100_000).select(
        noise.draw("id").alias("z"), noise.draw(col("id") + 1).alias("next")
    )
    stats_df = draws_df.agg(
        avg("z"),
        stddev("z") - 1,
        corr("z", "next"),
        skewness("z") / 2,
        kurtosis("z") / 4,
    )
    assert stats_df.first() == pytest.approx([0] * 5, abs=0.012)


def test_noise_depends_only_on_key_and_seed(spark):
    key = (lit("S000000"), lit(date(1995, 5, 1)))
    default_draw, reseeded_draw = (
        spark.range(1)
        .select(
            DeterministicNoise().draw(*key), DeterministicNoise(noise_seed=1).draw(*key)
        )
        .first()
    )
    assert default_draw == pytest.approx(0.002 * 0.50733513)
    assert reseeded_draw != default_draw


def test_one_missing_rate_removes_ten_feature_rows(spark, tmp_path):
    history = (
        make_rate_rows("NINE", range(9))
        + make_rate_rows("TEN", range(10))
        + make_rate_rows("HOLED", range(40))
    )
    data_dir = deliver(
        tmp_path,
        "rate_history",
        [*history, ("HOLED", day(20), float("nan"), make_timestamp(1))],
    )
    assert dict(
        features.rate_features(spark, data_dir).groupBy("ticker").count().collect()
    ) == {"TEN": 1, "HOLED": 21}


def test_snapshot_extends_lookback_for_sparse_tickers_and_excludes_stale_tickers(
    spark, tmp_path
):
    history = (
        make_rate_rows("DAILY", range(101))
        + make_rate_rows("SPARSE", range(0, 101, 10))
        + make_rate_rows("STALE", range(100))
    )
    data_dir = deliver(
        tmp_path, "rate_history", history + make_rate_rows("NEW", range(95, 101))
    )
    snapshot_df = features.latest_feature_snapshot(spark, data_dir)
    assert {row.ticker for row in snapshot_df.collect()} == {"DAILY", "SPARSE"}
    assert_matches_sql(snapshot_df, data_dir, features_sql.LATEST_FEATURE_SNAPSHOT)


def test_baseline_falls_back_to_latest_scorable_date(spark, tmp_path):
    data_dir = deliver(
        tmp_path,
        "daily_bars",
        bars("A", [*make_oscillating_prices(30), 0.0, *make_oscillating_prices(15)]),
    )
    allocation_df = desk.baseline_forecast_and_allocate(spark, data_dir)
    assert allocation_df.first().rate_date == day(30)
    assert_matches_sql(allocation_df, data_dir, desk_sql.BASELINE_FORECAST_AND_ALLOCATE)


def test_late_correction_does_not_change_earlier_point_in_time_rates(spark, tmp_path):
    data_dir = deliver(tmp_path, "daily_bars", bars("A", make_oscillating_prices(30)))
    before = {
        row.bar_date: row.base_rate
        for row in rates.point_in_time_rates(spark, data_dir).collect()
    }
    deliver(tmp_path, "daily_bars", bars("A", [55.0], start=12, fetched=18))
    after = {
        row.bar_date: row.base_rate
        for row in rates.point_in_time_rates(spark, data_dir).collect()
    }
    assert sorted(
        bar_date for bar_date in after if after[bar_date] != before[bar_date]
    ) == [day(offset) for offset in range(18, 23)]


def test_incremental_update_writes_only_affected_rates_and_is_idempotent(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    data_dir = deliver(
        tmp_path,
        "daily_bars",
        bars("A", make_oscillating_prices(40))
        + bars("B", make_oscillating_prices(40))
        + bars("HALTED", make_oscillating_prices(3)),
    )
    assert_matches_sql(
        rates.borrow_rates_incremental(spark, data_dir, output_dir),
        data_dir,
        rates_sql.BORROW_RATES_INCREMENTAL,
    )

    deliver(
        tmp_path,
        "daily_bars",
        bars("A", [90.0], start=40) + bars("B", [None], start=35, fetched=40),
    )
    count_before = Store(spark, output_dir).read("rates").count()
    updated_df = rates.borrow_rates_incremental(spark, data_dir, output_dir)
    assert_matches_sql(updated_df, data_dir, rates_sql.BORROW_RATES_INCREMENTAL)
    assert Store(spark, output_dir).read("rates").count() - count_before == 1 + 6 + 1

    assert_same_rows(
        rates.borrow_rates_incremental(spark, data_dir, output_dir).collect(),
        updated_df.collect(),
    )

    deliver(tmp_path, "daily_bars", bars("A", [50.0], start=5, fetched=6))
    full_rebuild_sql = f"SELECT ticker, bar_date, base_rate FROM ({DAILY_INDICATORS})"
    late_update_df = rates.borrow_rates_incremental(spark, data_dir, output_dir)
    assert_matches_sql(
        late_update_df.select("ticker", "bar_date", "base_rate"),
        data_dir,
        full_rebuild_sql,
    )


def test_incremental_update_extends_lookback_for_old_corrections_new_dates_and_stale_closes(
    spark, tmp_path
):
    initial_bars = (
        bars("A", make_oscillating_prices(40))
        + bars("A", make_oscillating_prices(30), start=41)
        + bars("B", make_oscillating_prices(30))
        + bars("B", make_oscillating_prices(3), start=68)
    )
    output_dir = str(tmp_path / "out")
    data_dir = deliver(tmp_path, "daily_bars", initial_bars)
    for fetch_offset, (ticker, bar_offset) in enumerate(
        [("A", 12), ("B", 69), ("NEW", 40)], start=80
    ):
        deliver(
            data_dir,
            "daily_bars",
            bars(ticker, [77.0], start=bar_offset, fetched=fetch_offset),
        )
        updated_df = rates.borrow_rates_incremental(spark, data_dir, output_dir)
        assert_matches_sql(updated_df, data_dir, rates_sql.BORROW_RATES_INCREMENTAL)
