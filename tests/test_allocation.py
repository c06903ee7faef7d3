"""Tests for the allocator: a worked example, edge cases, and optimality against exhaustive search."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from lendspark.functions.limits import Limits
from lendspark.operators.allocation import allocate, binding_limit
from lendspark.operators.replay import EXPECTED_FUNDED_TICKERS
from lendspark.plans import desk, desk_sql
from lendspark.plans.books import allocate_inventory
from lendspark.sources.store import Store
from tests.support import (
    assert_matches_sql,
    day,
    deliver,
    read_part_file_lines,
    make_timestamp,
)

SCHEMA = "ticker string, predicted_rate double, avg_daily_volume double"
# Worked example with eight bank stocks. Each of the four limits is binding for at least one row.
BANK_CANDIDATES = [
    ("C", 0.003271, 10_000_000.0),
    ("MS", 0.003091, 10_000_000.0),
    ("GS", 0.002975, 2_207_910.0),
    ("JPM", 0.002330, 10_000_000.0),
    ("WFC", 0.001293, 10_000_000.0),
    ("PNC", 0.001275, 10_000_000.0),
    ("BAC", -0.001181, 10_000_000.0),
    ("USB", -0.002388, 10_000_000.0),
]


def collect_shares_by_ticker(allocations_df):
    return {row.ticker: row.allocation_shares for row in allocations_df.collect()}


def test_worked_example(spark):
    allocations_df = allocate(
        spark.createDataFrame(BANK_CANDIDATES, SCHEMA), ranked=True
    ).orderBy("allocation_rank")
    assert allocations_df.select(
        "ticker", "allocation_shares", binding_limit()
    ).collect() == [
        ("C", 200_000, "concentration"),
        ("JPM", 200_000, "concentration"),
        ("MS", 200_000, "concentration"),
        ("WFC", 200_000, "concentration"),
        ("GS", 110_395, "liquidity"),
        ("PNC", 89_605, "inventory"),
        ("BAC", 0, "rate"),
        ("USB", 0, "rate"),
    ]


def test_missing_volume_column_falls_back_to_total_inventory(spark):
    shares = collect_shares_by_ticker(
        allocate(
            spark.createDataFrame(BANK_CANDIDATES, SCHEMA).drop("avg_daily_volume")
        )
    )
    assert shares == {
        ticker: 50_000 if rate > 0 else 0 for ticker, rate, _ in BANK_CANDIDATES
    }


def test_floors_caps_in_double_precision_and_breaks_ties_by_ticker(spark):
    candidates_df = spark.createDataFrame(
        [(ticker, 0.01, 1e9) for ticker in "edcba"] + [("Z", 0.0, 1e9)], SCHEMA
    )
    shares = collect_shares_by_ticker(
        allocate(candidates_df, limits=Limits(total_inventory=100, cap_fraction=0.29))
    )
    assert shares == {"a": 28, "b": 28, "c": 28, "d": 16, "e": 0, "Z": 0}


@pytest.mark.parametrize(
    ("rate", "volume", "problem"),
    [
        (None, 1.0, "rate"),
        (float("nan"), 1.0, "rate"),
        (0.1, None, "volume"),
        (0.1, -1.0, "volume"),
    ],
)
def test_unfiltered_invalid_rate_or_volume_raises(spark, rate, volume, problem):
    with pytest.raises(PySparkException, match=f"no usable {problem} for A"):
        allocate(spark.createDataFrame([("A", rate, volume)], SCHEMA)).collect()


def test_ticker_must_be_unique_only_within_a_book(spark):
    candidates_df = spark.createDataFrame(
        [(1, *BANK_CANDIDATES[0]), (2, *BANK_CANDIDATES[0])], f"book int, {SCHEMA}"
    )
    assert allocate(candidates_df, ["book"]).count() == 2
    with pytest.raises(ValueError, match="C is in one book more than once"):
        allocate(candidates_df)


@pytest.mark.parametrize(
    "setting",
    [{"total_inventory": -1}, {"total_inventory": 0.5}, {"cap_fraction": float("nan")}],
)
def test_rejects_invalid_limits(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Limits(**setting)


small_books_strategy = st.tuples(
    st.integers(0, 9),
    st.lists(st.tuples(st.integers(-2, 5), st.integers(0, 4)), max_size=4),
)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(small_books_strategy, min_size=40, max_size=40))
def test_income_matches_exhaustive_search(spark, books):
    rows = [
        (book, budget, f"T{index}", float(rate), float(cap))
        for book, (budget, offers) in enumerate(books)
        for index, (rate, cap) in enumerate(offers)
    ]
    candidates_df = spark.createDataFrame(
        rows, f"book int, total_inventory long, {SCHEMA}"
    )
    allocations = allocate(
        candidates_df, ["book"], Limits(cap_fraction=1, liquidity_fraction=1)
    ).collect()
    for book, (budget, offers) in enumerate(books):
        book_rows = [row for row in allocations if row.book == book]
        feasible = (
            choice
            for choice in product(*(range(cap + 1) for _, cap in offers))
            if sum(choice) <= budget
        )
        max_income = max(
            sum(rate * shares for (rate, _), shares in zip(offers, choice))
            for choice in feasible
        )
        assert sum(row.allocation_shares for row in book_rows) <= budget
        assert all(
            0 <= row.allocation_shares <= row.avg_daily_volume for row in book_rows
        )
        assert (
            sum(row.predicted_rate * row.allocation_shares for row in book_rows)
            == max_income
        )


def test_reports_rejected_candidates_and_allocates_valid_ones(spark, tmp_path):
    deliver(tmp_path, "books", [(1, None, None, None), (2, -5, None, None)])
    submissions = [
        (book, "A", 0.01, None, 100.0, make_timestamp()) for book in (1, 2, 3)
    ]
    withdrawn = [
        (1, "B", 0.02, None, 100.0, make_timestamp()),
        (1, "B", None, None, 100.0, make_timestamp(1)),
    ]
    data_dir = deliver(tmp_path, "book_candidates", submissions + withdrawn)
    output_dir = str(tmp_path / "out")
    assert allocate_inventory(spark, data_dir, output_dir).collect() == [
        (1, "A", 0.01, 5, 1)
    ]
    assert Store(spark, output_dir).notes["reports"]["rejects"] == {
        "bad_rate": 1,
        "bad_settings": 1,
        "unknown_book": 1,
    }


def test_allocation_csv_is_sorted_and_overwritten_on_rerun(
    spark, medium_data, tmp_path
):
    output_dir = str(tmp_path / "missing" / "folder")
    desk.baseline_forecast_and_allocate(
        spark, medium_data, output_dir, limits=Limits(total_inventory=10)
    )
    allocations_df = desk.baseline_forecast_and_allocate(spark, medium_data, output_dir)
    store = Store(spark, output_dir)
    header, *lines = read_part_file_lines(store.path("allocations_csv"))
    csv_rows = [
        (ticker, int(shares))
        for ticker, _, shares in (line.split(",") for line in lines)
    ]
    assert header == "Ticker,PredictedBorrowRate,AllocationShares"
    assert csv_rows == sorted(
        collect_shares_by_ticker(allocations_df).items(),
        key=lambda item: (-item[1], item[0]),
    )
    assert sum(shares for _, shares in csv_rows) == 1_000_000
    assert (
        store.notes["reports"]["dropped_tickers"]["no_volume"]
        == store.read("dropped_tickers").count()
        > 0
    )


def test_backtest_funds_all_candidates_when_top_tickers_do_not_exhaust_inventory(
    spark, tmp_path
):
    rng = random.Random(0)
    keys = [
        (f"T{i}", day(offset))
        for i in range(2 * EXPECTED_FUNDED_TICKERS)
        for offset in range(3)
    ]
    volumes = {day(0): 100, day(1): 200_000, day(2): 90_000_000}
    bars = [
        {
            "ticker": ticker,
            "bar_date": date,
            "volume": volumes[date],
            "fetched_at": make_timestamp(),
        }
        for ticker, date in keys
    ]
    deliver(tmp_path, "daily_bars", bars)
    data_dir = deliver(
        tmp_path,
        "rate_history",
        [(*key, rng.uniform(0.001, 0.01), make_timestamp()) for key in keys],
    )
    backtest_df = desk.allocation_backtest(spark, data_dir)
    assert [
        row.funded_tickers for row in backtest_df.orderBy("rate_date").collect()
    ] == [200, 200, 5]
    assert_matches_sql(backtest_df, data_dir, desk_sql.ALLOCATION_BACKTEST)
