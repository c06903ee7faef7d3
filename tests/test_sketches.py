"""Tests that approximate reports match the exact results within their stated error bounds."""

import math
from collections import defaultdict
from statistics import fmean

import pytest

from lendspark.plans.inputs_sql import CURRENT_RATES
from lendspark.plans.market import feed_activity_approx
from lendspark.plans.rates import rate_quantiles_approx
from lendspark.plans.scenarios import scenario_bands_approx
from lendspark.plans.scenarios_sql import COMPOUND_PATHS
from tests.support import fetch_sql_rows, read_table_rows

RANK_ERROR = 0.002


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def group_rows(rows, key_fn):
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return groups


def assert_quantiles(row, values, **probabilities):
    values = sorted(values)
    for column, probability in probabilities.items():
        lower = values[max(math.floor((probability - RANK_ERROR) * len(values)), 1) - 1]
        upper = values[
            min(math.ceil((probability + RANK_ERROR) * len(values)), len(values)) - 1
        ]
        assert lower - 1e-9 * abs(lower) <= row[column] <= upper + 1e-9 * abs(upper)


def test_daily_rate_quantiles_are_within_error_bounds(spark, data):
    rows_by_date = group_rows(
        fetch_sql_rows(data, f"FROM ({CURRENT_RATES}) WHERE borrow_rate IS NOT NULL"),
        lambda row: row["rate_date"],
    )
    for row in rate_quantiles_approx(spark, data).collect():
        rates = [record["borrow_rate"] for record in rows_by_date.pop(row.rate_date)]
        assert (row.tickers, row.positive_rates) == (
            len(rates),
            sum(rate > 0 for rate in rates),
        )
        assert_quantiles(row, rates, p05=0.05, p50=0.5, p95=0.95, p99=0.99)
    assert not rows_by_date


def test_scenario_bands_are_within_error_bounds(spark, data):
    path_rows = fetch_sql_rows(data, f"FROM ({COMPOUND_PATHS}) WHERE step_no > 0")
    rows_by_account_step = group_rows(
        path_rows, lambda row: (row["account_id"], row["step_no"])
    )
    for row in scenario_bands_approx(spark, data).collect():
        values = [
            record["path_value"]
            for record in rows_by_account_step.pop((row.account_id, row.step_no))
        ]
        assert (row.paths, row.mean_value) == (
            len(values),
            pytest.approx(fmean(values)),
        )
        assert_quantiles(row, values, p05=0.05, p50=0.5, p95=0.95)
    assert not rows_by_account_step


def test_feed_activity_is_within_error_bounds(spark, data):
    rows_by_hour = group_rows(
        read_table_rows(data, "intraday_bars"),
        lambda row: row["bar_ts"].replace(minute=0, second=0, microsecond=0),
    )
    for row in feed_activity_approx(spark, data).toArrow().to_pylist():
        hour_rows = rows_by_hour.pop(row["hour_start"])
        bar_keys = {(record["ticker"], record["bar_ts"]) for record in hour_rows}
        assert row["deliveries"] == len(hour_rows)
        assert row["distinct_bars"] == pytest.approx(len(bar_keys), rel=0.03)
        assert row["active_tickers"] == pytest.approx(
            len({ticker for ticker, _ in bar_keys}), rel=0.03
        )
        delays = [
            (record["fetched_at"] - record["bar_ts"]).total_seconds()
            for record in hour_rows
        ]
        assert_quantiles(row, delays, delay_p50=0.5, delay_p99=0.99)
    assert not rows_by_hour
