"""Tests for the model-based allocation jobs. Shares must exactly match those computed from each job's predictions."""

import csv
from collections import defaultdict

import pytest

from lendspark.functions.limits import Limits
from lendspark.operators.model import TreeSettings
from lendspark.plans import desk, models
from lendspark.plans.books_sql import BOOK_SETTINGS
from lendspark.plans.desk_sql import REQUEST_SNAPSHOTS
from lendspark.plans.features_sql import NEXT_DAY_TRAINING_SET
from lendspark.plans.inputs_sql import TRAILING_VOLUMES
from lendspark.plans.rates_sql import LOAD_MARKET_AND_RATES
from lendspark.sources.store import Store
from tests.support import (
    Stopped,
    assert_matches_sql,
    day,
    deliver,
    append_daily_bars,
    read_part_file_lines,
    reference_greedy_allocation,
    fetch_sql_rows,
    crash_at_commit,
    read_table_rows,
)

FAST_TREE_SETTINGS = TreeSettings(trees=4, learning_rate=0.5)


@pytest.fixture(scope="module")
def model(tmp_path_factory):
    return {
        "model_dir": str(tmp_path_factory.mktemp("model")),
        "settings": FAST_TREE_SETTINGS,
    }


@pytest.fixture(scope="module")
def usable_predictions(spark, awkward_data, model):
    predictions_df = models.predict_latest(spark, awkward_data, **model).filter(
        "avg_daily_volume >= 0"
    )
    return predictions_df.select(
        "ticker", "predicted_rate", "avg_daily_volume"
    ).collect()


def test_daily_job_allocates_from_saved_model_predictions(
    spark, awkward_data, model, usable_predictions, tmp_path
):
    rows = (
        desk.forecast_and_allocate(spark, awkward_data, str(tmp_path), **model)
        .orderBy("allocation_rank")
        .collect()
    )
    expected = sorted(
        reference_greedy_allocation(usable_predictions).items(),
        key=lambda item: (-item[1], item[0]),
    )
    assert [(row.ticker, row.allocation_shares) for row in rows] == expected
    assert expected[0][1] > 0
    assert Store(spark, str(tmp_path)).notes["reports"]["dropped_tickers"].keys() <= {
        "no_volume",
        "negative_volume",
    }


def test_all_books_are_allocated_from_same_predictions(
    spark, awkward_data, model, usable_predictions, as_if_huge
):
    submitted_keys = {
        (row["book_id"], row["ticker"])
        for row in read_table_rows(awkward_data, "book_candidates")
    }
    expected = {}
    for book in fetch_sql_rows(awkward_data, f"FROM ({BOOK_SETTINGS}) WHERE is_usable"):
        candidates = [
            row
            for row in usable_predictions
            if (book["book_id"], row.ticker) in submitted_keys
        ]
        shares = reference_greedy_allocation(
            candidates, book["budget"], book["most"], book["liquid"]
        )
        expected |= {
            (book["book_id"], ticker): count for ticker, count in shares.items()
        }
    rows = desk.forecast_and_allocate_books(spark, awkward_data, **model).collect()
    assert {
        (row.book_id, row.ticker): row.allocation_shares for row in rows
    } == expected


def test_pipeline_resumes_after_crash_and_reruns_only_changed_stages(
    spark, small_data, tmp_path
):
    def get_stage_paths():
        store = Store(spark, str(tmp_path))
        return {
            name: store.path(name)
            for name in ("rates", "model", "allocations")
            if name in store
        }

    with crash_at_commit(2), pytest.raises(Stopped):
        desk.bars_to_allocations(
            spark, small_data, str(tmp_path), settings=FAST_TREE_SETTINGS
        )
    paths_after_crash = get_stage_paths()
    assert list(paths_after_crash) == ["rates"]

    rows = desk.bars_to_allocations(
        spark, small_data, str(tmp_path), settings=FAST_TREE_SETTINGS
    ).collect()
    paths_after_resume = get_stage_paths()
    reference_rows = fetch_sql_rows(small_data, LOAD_MARKET_AND_RATES)
    rates = {
        (row["ticker"], row["bar_date"]): row["borrow_rate"] for row in reference_rows
    }
    candidates = [
        (row.ticker, row.predicted_rate, row.avg_daily_volume) for row in rows
    ]
    assert paths_after_resume["rates"] == paths_after_crash["rates"]
    assert [row.borrow_rate for row in rows] == pytest.approx(
        [rates[row.ticker, row.rate_date] for row in rows]
    )
    assert (
        {row.ticker: row.allocation_shares for row in rows}
        == reference_greedy_allocation(candidates)
        != {}
    )
    assert Store(spark, str(tmp_path)).notes["reports"]["held_out_accuracy"]["r2"] > 0.5

    desk.bars_to_allocations(
        spark,
        small_data,
        str(tmp_path),
        settings=FAST_TREE_SETTINGS,
        limits=Limits(total_inventory=5),
    )
    assert [
        name
        for name, path in get_stage_paths().items()
        if path != paths_after_resume[name]
    ] == ["allocations"]


@pytest.mark.parametrize("tables", ["small_data", "awkward_data"])
def test_each_request_is_scored_and_allocated_independently(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    output_dir = str(tmp_path / "out")
    result_df = desk.requests_to_allocations(
        spark, data_dir, output_dir, settings=FAST_TREE_SETTINGS
    )
    assert_matches_sql(
        result_df.drop("predicted_rate", "allocation_shares"),
        data_dir,
        REQUEST_SNAPSHOTS,
    )
    rows_by_request = defaultdict(list)
    reports = Store(spark, output_dir).notes["reports"]
    for row in result_df.collect():
        rows_by_request[row.request_id].append(row)
    assert rows_by_request and reports["held_out_accuracy"]["rmse"] > 0
    for request_id, rows in rows_by_request.items():
        expected = reference_greedy_allocation(
            [(row.ticker, row.predicted_rate, row.avg_daily_volume) for row in rows]
        )
        assert {row.ticker: row.allocation_shares for row in rows} == expected
        header, *lines = csv.reader(
            read_part_file_lines(
                f"{reports['paths']['allocations_csv']}/request_id={request_id}"
            )
        )
        assert header == ["Ticker", "PredictedBorrowRate", "AllocationShares"]
        assert [int(shares) for *_, shares in lines] == sorted(
            expected.values(), reverse=True
        )


def test_pipeline_rerun_does_not_reuse_stale_files_or_model(spark, tmp_path):
    def run_pipeline(request_id, num_days):
        data_dir = append_daily_bars(
            tmp_path / str(request_id),
            [("A", i, 1.1**i, 10**7) for i in range(num_days)],
        )
        deliver(
            deliver(data_dir, "watchlist", [("A",)]),
            "fetch_requests",
            [(request_id, None, None)],
        )
        result_df = desk.requests_to_allocations(
            spark, data_dir, str(tmp_path / "out"), settings=TreeSettings(trees=1)
        )
        return [(row.request_id, row.rate_date) for row in result_df.collect()]

    assert run_pipeline(-1, num_days=30) == [(-1, day(29))]
    assert run_pipeline(2, num_days=20) == []


def test_perfect_foresight_income_is_at_least_model_income(
    spark, awkward_data, tmp_path
):
    output_dir = str(tmp_path / "out")
    model_dir = str(tmp_path / "model")
    backtest_df = desk.model_allocation_backtest(
        spark,
        awkward_data,
        output_dir,
        model_dir=model_dir,
        settings=FAST_TREE_SETTINGS,
    )
    inputs_sql = f"""
        SELECT rate_date, r.ticker, next_rate, avg_daily_volume
        FROM ({NEXT_DAY_TRAINING_SET}) r
        ASOF JOIN ({TRAILING_VOLUMES}) v ON r.ticker = v.ticker AND rate_date >= bar_date
        WHERE split = 'test' AND avg_daily_volume >= 0
    """
    assert_matches_sql(
        backtest_df.select("rate_date", "ticker", "next_rate", "avg_daily_volume"),
        awkward_data,
        inputs_sql,
    )

    rows_by_date = defaultdict(list)
    for row in backtest_df.collect():
        rows_by_date[row.rate_date].append(row)
    for rows in rows_by_date.values():
        for rate_col, shares_col in (
            ("predicted_rate", "model_shares"),
            ("next_rate", "foresight_shares"),
        ):
            expected = reference_greedy_allocation(
                [(row.ticker, row[rate_col], row.avg_daily_volume) for row in rows]
            )
            assert {row.ticker: row[shares_col] for row in rows} == expected
    income_rows = Store(spark, output_dir).read("income").collect()
    assert len(income_rows) == len(rows_by_date) > 0
    assert all(row.model_income <= row.foresight_income + 1e-9 for row in income_rows)
