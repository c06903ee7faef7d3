"""Tests for book allocation and planned trade reports against hand-calculated values."""

import math
from statistics import stdev

import pytest

from lendspark.plans import books, desk, trades
from tests.support import (
    assert_same_rows,
    day,
    deliver,
    append_daily_bars,
    make_timestamp,
)

NAN = math.nan
BOOKS = [
    (1, 100, 0.29, 0.1),
    (2, None, None, None),
    (3, 70, None, None),
    (4, 100, NAN, None),
]
# (book ID, ticker, rate, volume, submission day offset)
SUBMISSIONS = [
    (1, "A", 0.05, 200.0, 0),
    (1, "B", 0.04, 1e6, 0),
    (1, "C", 0.03, 1e6, 0),
    (1, "c", 0.03, 1e6, 0),
    (1, "E", 0.0, 1e6, 0),
    (1, "F", 0.9, 1e6, 0),
    (1, "F", NAN, -1.0, 1),
    (2, "A", 0.01, 300.0, 0),
    (2, "G", 0.02, -1.0, 0),
    (4, "A", None, 1e9, 0),
    (9, "A", 0.5, 1e9, 0),
]


def write_books(data_dir, settings, submissions):
    rows = [
        (book_id, ticker, rate, None, volume, make_timestamp(offset))
        for book_id, ticker, rate, volume, offset in submissions
    ]
    return deliver(deliver(data_dir, "books", settings), "book_candidates", rows)


def write_plans(data_dir, columns, plans):
    """Write each trade plan twice to exercise deduplication."""
    rows = [
        dict(zip(["trade_id", *columns.split()], (trade_id, *plan)))
        for trade_id, plan in enumerate(plans)
    ]
    return deliver(data_dir, "trade_plans", rows * 2)


@pytest.fixture(scope="module")
def desk_books(tmp_path_factory):
    return write_books(tmp_path_factory.mktemp("books"), BOOKS, SUBMISSIONS)


def test_allocation_limits_report_binding_constraint(spark, desk_books):
    # In double precision, 0.29 * 100 is slightly less than 29.
    assert sorted(books.allocation_limits(spark, desk_books).collect()) == [
        (1, "A", 28, 20, 20, "liquidity"),
        (1, "B", 28, 100_000, 28, "concentration"),
        (1, "C", 28, 100_000, 28, "concentration"),
        (1, "E", 28, 100_000, 0, "rate"),
        (1, "c", 28, 100_000, 24, "inventory"),
        (2, "A", 200_000, 15, 15, "liquidity"),
    ]


def test_totals_include_books_without_candidates(spark, desk_books):
    expected = [
        (1, 4, 100, 0, 1 + 1.12 + 0.84 + 0.72, 0.03),
        (2, 1, 15, 999_985, 0.15, 0.0),
        (3, 0, 0, 70, 0.0, 0.0),
    ]
    assert_same_rows(books.allocation_totals(spark, desk_books).collect(), expected)


def test_rejects_report_first_failure_of_latest_submission(spark, desk_books):
    rejects = (
        books.allocation_input_rejects(spark, desk_books)
        .toArrow()
        .sort_by("book_id")
        .to_pylist()
    )
    assert [tuple(row.values()) for row in rejects] == [
        (1, "F", make_timestamp(1), "bad_rate"),
        (2, "G", make_timestamp(), "bad_volume"),
        (4, "A", make_timestamp(), "bad_settings"),
        (9, "A", make_timestamp(), "unknown_book"),
    ]


def test_liquidity_cap_falls_back_to_inventory_without_volume(spark, desk_books):
    shares = {
        row[:2]: row.allocation_shares
        for row in books.allocate_without_volume(spark, desk_books).collect()
    }
    assert shares == {
        **{(1, ticker): 10 for ticker in "ABCc"},
        (1, "E"): 0,
        (2, "A"): 50_000,
        (2, "G"): 50_000,
    }


def test_parameter_sweep_ignores_configured_book_fractions(spark, desk_books):
    scenarios = {
        row[:4]: row[4:]
        for row in books.allocation_parameter_sweep(spark, desk_books).collect()
    }
    assert len(scenarios) == 2 * 27
    assert scenarios[1, 50, 10, 2] == pytest.approx(
        (4, 4 + 5 + 5 + 5, 0.2 + 0.2 + 0.15 + 0.15)
    )
    assert scenarios[1, 200, 40, 10] == pytest.approx(
        (4, 20 + 80 + 80 + 20, 1 + 3.2 + 2.4 + 0.6)
    )
    assert scenarios[2, 100, 20, 10] == pytest.approx((1, 30, 0.3))


def test_crowding_limit_uses_max_valid_volume(spark, desk_books):
    rows = sorted(books.ticker_crowding(spark, desk_books).collect())
    assert rows == [
        ("A", 2, 35, 15, 20),
        ("B", 1, 28, 50_000, 0),
        ("C", 1, 28, 50_000, 0),
        ("c", 1, 24, 50_000, 0),
    ]


@pytest.mark.parametrize("volume", [20.0, 1e20 / 0.7, 2e20 / 0.9, 1e300])
def test_crowding_clamps_only_final_values_to_int64(spark, tmp_path, volume):
    settings = [(book_id, 2**62, 1.0, 2.0**62) for book_id in range(3)]
    data_dir = write_books(
        tmp_path, settings, [(book_id, "A", 0.01, volume, 0) for book_id in range(3)]
    )
    unclamped = 3 * 2**62, int(0.05 * volume), max(3 * 2**62 - int(0.05 * volume), 0)
    assert books.ticker_crowding(spark, data_dir).collect() == [
        ("A", 3, *(min(value, 2**63 - 1) for value in unclamped))
    ]


def test_rebalance_recalls_loans_when_rate_is_missing_or_negative(spark, tmp_path):
    append_daily_bars(
        tmp_path, [("A", 0, 1.0, 1_000), ("A", 2, 1.0, 3_000), ("B", 0, 1.0, 10**8)]
    )
    rate_rows = [
        ("A", 0, 0.1),
        ("A", 1, 0.1),
        ("A", 2, 0.1),
        ("A", 5, -0.1),
        ("B", 0, 0.2),
        ("B", 2, 0.2),
        ("C", 0, 0.9),
    ]
    data_dir = deliver(
        tmp_path,
        "rate_history",
        [
            (ticker, day(offset), rate, make_timestamp())
            for ticker, offset, rate in rate_rows
        ],
    )
    assert sorted(desk.rebalance_orders(spark, data_dir).collect()) == [
        (day(0), "A", 0, 50, 50),
        (day(0), "B", 0, 200_000, 200_000),
        (day(1), "B", 200_000, 0, -200_000),
        (day(2), "A", 50, 100, 50),
        (day(2), "B", 0, 200_000, 200_000),
        (day(5), "A", 100, 0, -100),
        (day(5), "B", 200_000, 0, -200_000),
    ]


def test_account_risk_skips_missing_values_and_requires_positive_capital(
    spark, tmp_path
):
    plans = [
        (1, 100.0, 95.0, None, None),
        (1, 10.0, 12.0, 50, 2.5),
        (1, 10.0, None, 3, 2.0),
        (2, NAN, 1.0, None, 3.0),
    ]
    plans.append((None, 1.0, 0.0, 1, 1.0))
    data_dir = write_plans(
        tmp_path, "account_id entry_price stop_price shares risk_pct", plans
    )
    deliver(data_dir, "accounts", [(1, 10_000.0, 1), (2, 0.0, 1), (3, 5.0, 1)])
    expected = [
        (1, 3, 1, 200 * 5 + 50 * 0.01, 20_530.0, 0.10005),
        (2, 1, 1, 0.0, 0.0, None),
    ]
    assert_same_rows(trades.account_risk_summary(spark, data_dir).collect(), expected)


def test_liquidity_check_uses_volume_before_plan_date(spark, tmp_path):
    volumes = [10**9, *[1_000] * 19, None, 10**9]
    append_daily_bars(
        tmp_path, [("AB", offset, 1.0, volume) for offset, volume in enumerate(volumes)]
    )
    plans = [
        (" ab ", make_timestamp(21, 86_399), 50),
        ("AB", make_timestamp(21), 51),
        ("AB", make_timestamp(21), None),
        ("AB", make_timestamp(0), 1),
    ]
    data_dir = write_plans(
        tmp_path,
        "ticker planned_at shares",
        [*plans, ("AB\u00a0", make_timestamp(21), 1), ("AB", None, 1)],
    )
    assert sorted(trades.trade_liquidity_check(spark, data_dir).collect()) == [
        (0, 50, 1_000.0, False),
        (1, 51, 1_000.0, True),
        (2, None, 1_000.0, None),
        *((trade_id, 1, None, None) for trade_id in (3, 4, 5)),
    ]


def test_portfolio_tail_risk_uses_worst_two_of_21_days(spark, tmp_path):
    closes = [100.0, 50.0, 40.0, *[60.0] * 19]
    append_daily_bars(
        tmp_path,
        [
            *(("A", offset, close, 1) for offset, close in enumerate(closes)),
            ("LATE", 9, 5.0, 1),
        ],
    )
    plans = [
        (1, "a", 10.0, 30),
        (1, " A", 10.0, -20),
        (1, "LATE", 7.0, 1),
        (1, "UNKNOWN", 1.0, 1),
        (2, "A", NAN, 1),
    ]
    data_dir = write_plans(tmp_path, "account_id ticker entry_price shares", plans)
    daily_pnl = [-50, -20, 50, *[0] * 18]
    expected = [(1, 3, 107.0, 21, -20 / 21, stdev(daily_pnl), 20.0, 35.0)]
    assert_same_rows(trades.planned_portfolio_risk(spark, data_dir).collect(), expected)


@pytest.mark.parametrize(
    "closes, figures",
    [([4.0], (0, None, None, None, None)), ([4.0, 5.0], (1, 2, None, -2, -2))],
)
def test_portfolio_risk_with_one_or_two_dates(spark, tmp_path, closes, figures):
    append_daily_bars(
        tmp_path, [("A", offset, close, 1) for offset, close in enumerate(closes)]
    )
    data_dir = write_plans(
        tmp_path, "account_id ticker entry_price shares", [(1, "A", 8.0, 1)]
    )
    assert trades.planned_portfolio_risk(spark, data_dir).collect() == [
        (1, 1, 8.0, *figures)
    ]
