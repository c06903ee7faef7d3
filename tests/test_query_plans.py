"""Tests that physical plans scale to large tables: scan and shuffle counts, column pruning and predicate pushdown."""

import re

import pytest

from lendspark.plans.catalog import JOBS
from lendspark.plans.inputs import load_requests_and_bars
from tests.support import deliver, append_daily_bars, rows_scanned

# Expected (input table scans, shuffles) in each job's final plan.
SCANS_AND_SHUFFLES = {
    "calendar_align": (1, 2),
    "bar_gaps": (1, 2),
    "bar_resample": (1, 2),
    "price_indicators": (1, 2),
    "point_in_time_rates": (1, 2),
    "intraday_borrow_rates": (1, 2),
    "rate_features": (1, 2),
    "per_ticker_rate_models": (1, 2),
    "sma_backtest": (1, 2),
    "sma_window_sweep": (1, 2),
    "intraday_sma_backtest": (1, 2),
    "feed_activity_approx": (1, 1),
    "allocation_limits": (2, 2),
    "allocation_parameter_sweep": (2, 2),
    "trade_risk_sheet": (1, 1),
    "trade_price_check": (2, 3),
    "compound_paths": (2, 2),
    "what_if_growth": (1, 0),
}


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(job_name):
        JOBS[job_name](spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SCANS_AND_SHUFFLES)
def test_plan_has_expected_scans_and_shuffles_and_no_slow_operators(plan_of, name):
    plan = plan_of(name)
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert (operators.count("Scan"), operators.count("Exchange")) == SCANS_AND_SHUFFLES[
        name
    ]
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|SinglePartition", plan)


def test_unused_columns_are_pruned(plan_of):
    read_schema = (
        "struct<ticker:string,bar_date:date,close_price:double,fetched_at:timestamp>"
    )
    assert f"ReadSchema: {read_schema}" in plan_of("price_indicators")


@pytest.mark.parametrize("name", ["avg_daily_volume", "daily_intraday_reconcile"])
def test_date_filter_is_pushed_down_to_file_scan(plan_of, name):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(bar_date,2025-", plan_of(name)
    )


def test_baseline_allocation_scans_calendar_and_bars_once_each(spark, small_data):
    with rows_scanned(spark) as scan_row_counts:
        JOBS["baseline_forecast_and_allocate"](spark, small_data)
    raw_bars_df = spark.read.parquet(f"{small_data}/daily_bars.parquet")
    ticker_count = raw_bars_df.select("ticker").distinct().count()
    assert [
        row_count for row_count in scan_row_counts if row_count > 2 * ticker_count
    ] == [raw_bars_df.count()] * 2


def test_small_request_filters_bars_before_shuffle(spark, tmp_path, capsys):
    append_daily_bars(
        tmp_path,
        [
            (f"T{ticker_id}", offset, 1.0, 1)
            for ticker_id in range(20)
            for offset in range(90)
        ],
    )
    data_dir = deliver(
        deliver(tmp_path, "watchlist", []), "fetch_requests", [(1, ["T3"], 1)]
    )
    _, bars_df = load_requests_and_bars(spark, data_dir)
    bars_df.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PushedFilters: .*GreaterThan\(bar_date,2025-02-28\)", plan)
    assert (
        plan.index("Join type: LeftSemi")
        < re.search(r"hashpartitioning\(ticker#\d+, bar_date", plan).start()
    )
