"""Tests for the market calendar and for aligning ticker data to it."""

import random
from bisect import bisect_right

import pytest
from pyspark.sql.functions import col, date_from_unix_date

from lendspark.operators.calendar import Calendar
from lendspark.plans.market import bar_gaps, calendar_align, liquidity_snapshot
from tests.support import day, deliver, make_timestamp


def make_bar(ticker, offset, close, volume=None):
    return {
        "ticker": ticker,
        "bar_date": day(offset),
        "close_price": close,
        "volume": volume,
        "fetched_at": make_timestamp(),
    }


@pytest.mark.parametrize(
    "days",
    [
        (),
        (0,),
        (-33, -1, 30, 31, 32),
        tuple(sorted(random.Random(0).sample(range(200), 90))),
    ],
)
def test_position_counts_market_dates_on_or_before_date(spark, days):
    calendar = Calendar(days)
    dates_df = spark.range(-70, 270).select(
        "id", date_from_unix_date(col("id").cast("int")).alias("date")
    )
    rows = dates_df.select(
        "id", calendar.position("date"), calendar.includes("date")
    ).collect()
    assert [(position, bool(included)) for _, position, included in rows] == [
        (bisect_right(days, epoch_day), epoch_day in days) for epoch_day, _, _ in rows
    ]


def test_closes_are_only_forward_filled_and_volumes_are_not_filled(spark, tmp_path):
    other_bars = [make_bar("OTHER", offset, 1.0) for offset in (0, 1, 2, 5, 6)]
    data_dir = deliver(
        tmp_path,
        "daily_bars",
        [*other_bars, make_bar("A", 1, 10.0, 7), make_bar("A", 5, None, 8)],
    )
    aligned_df = (
        calendar_align(spark, data_dir).filter("ticker = 'A'").orderBy("bar_date")
    )
    assert aligned_df.select(
        "has_bar", "volume", "filled_close", "stale_rows"
    ).collect() == [
        (False, None, None, None),
        (True, 7, 10.0, 0),
        (False, None, 10.0, 1),
        (True, 8, 10.0, 2),
        (False, None, 10.0, 3),
    ]
    assert bar_gaps(spark, data_dir).collect() == [("A", day(2), day(6), 3, 10.0, None)]


def test_liquidity_window_uses_latest_market_dates_not_latest_ticker_bars(
    spark, tmp_path
):
    bar_counts = {"LIVE": 40, "HALTED": 22, "GONE": 20}
    bars = [
        make_bar(ticker, i, 5.0, i * 100)
        for ticker, num_bars in bar_counts.items()
        for i in range(num_bars)
    ]
    assert sorted(
        liquidity_snapshot(spark, deliver(tmp_path, "daily_bars", bars)).collect()
    ) == [
        ("GONE", None, 0, None, None),
        ("HALTED", None, 2, 2050.0, 102),
        ("LIVE", 5.0, 20, 2950.0, 147),
    ]
