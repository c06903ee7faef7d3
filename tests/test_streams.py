"""Tests that streaming results match batch results regardless of arrival order, batching, replays and restarts."""

import os
import random
import time

import pytest
from pyspark.errors import StreamingQueryException

from lendspark.operators.model import TreeSettings
from lendspark.plans import desk, streams
from lendspark.plans.files_sql import MARKET_FILES_QUARANTINE
from lendspark.plans.models import train_rate_model
from lendspark.sources.store import Store
from lendspark.sources.tables import stream_table
from lendspark.streaming import market_files, trade_risk
from lendspark.streaming.runner import Schedule, start
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    deliver,
    make_timestamp,
    get_reference_sql,
    crash_at_commit,
)

ONE_FILE_PER_BATCH = Schedule(files_per_batch=1)
STREAMED_TABLES = {
    streams.stream_baseline_allocations: "daily_bars",
    streams.stream_book_allocations: "book_candidates",
    streams.stream_daily_bars: "intraday_bars",
    streams.stream_live_rates: "intraday_bars",
    streams.stream_rate_features: "rate_history",
    streams.stream_market_files: "market_files",
    streams.stream_trade_risk: "trade_plans",
}


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_stream_matches_sql_after_out_of_order_input_crash_and_replay(
    spark, tmp_path, job
):
    tables = generate_edge_case_tables(seed=1)
    table_name = STREAMED_TABLES[job]
    output_dir = str(tmp_path / "out")
    rows = random.Random(0).sample(tables[table_name], len(tables[table_name]))
    data_dir = deliver(tmp_path, "books", tables["books"])
    deliver(data_dir, table_name, rows[0::3])
    deliver(data_dir, table_name, rows[1::3])
    with crash_at_commit(2, after_writing=True), pytest.raises(StreamingQueryException):
        job(spark, data_dir, output_dir, schedule=ONE_FILE_PER_BATCH)
    deliver(data_dir, table_name, rows[2::3] + rows[:3])
    assert_matches_sql(
        job(spark, data_dir, output_dir, schedule=ONE_FILE_PER_BATCH),
        data_dir,
        get_reference_sql(job),
    )
    assert Store(spark, output_dir).revision == 4


def test_model_stream_matches_batch_allocation(spark, tmp_path):
    tables = generate_edge_case_tables()
    output_dir = str(tmp_path / "out")
    model_kwargs = {
        "model_dir": str(tmp_path / "model"),
        "settings": TreeSettings(trees=3),
    }
    for batch_index in (0, 1):
        deliver(tmp_path, "daily_bars", tables["daily_bars"][batch_index::2])
        data_dir = deliver(
            tmp_path, "rate_history", tables["rate_history"][batch_index::2]
        )
        if not batch_index:
            train_rate_model(spark, data_dir, **model_kwargs)
        streamed_df = streams.stream_allocations(
            spark, data_dir, output_dir, **model_kwargs
        )
    batch_df = desk.forecast_and_allocate(spark, data_dir, **model_kwargs).drop(
        "allocation_rank"
    )
    assert batch_df.count() > 0
    assert_same_rows(
        streamed_df.select(*batch_df.columns).collect(), batch_df.collect()
    )
    assert {"predictions", "allocations"} <= set(Store(spark, output_dir))
    assert Store(spark, model_kwargs["model_dir"]).revision == 1


def test_live_rates_keep_bounded_state_and_recover_when_forward_fill_seed_is_nulled(
    spark, tmp_path
):
    def ingest_and_count_state(fetch_offset, closes):
        bars = [
            ("A", make_timestamp(0, second), close, 1, make_timestamp(1, fetch_offset))
            for second, close in closes.items()
        ]
        data_dir = deliver(tmp_path, "intraday_bars", bars)
        job = streams.stream_live_rates
        assert_matches_sql(
            job(spark, data_dir, str(tmp_path / "out")),
            data_dir,
            get_reference_sql(job),
        )
        return Store(spark, str(tmp_path / "out")).read("tails").count()

    assert (
        ingest_and_count_state(
            5, {second: 100.0 + second * 7 % 11 for second in range(40)}
        )
        == 11
    )
    assert ingest_and_count_state(9, dict.fromkeys(range(20, 30))) == 21
    assert ingest_and_count_state(7, {25: 55.0, 3: 1.0, 40: 99.0}) == 11


def test_late_rate_rewrites_only_affected_features(spark, tmp_path):
    def ingest_and_count_features(load_day, rates):
        data_dir = deliver(
            tmp_path,
            "rate_history",
            [
                ("A", day(offset), rate, make_timestamp(load_day))
                for offset, rate in rates.items()
            ],
        )
        job = streams.stream_rate_features
        assert_matches_sql(
            job(spark, data_dir, str(tmp_path / "out")),
            data_dir,
            get_reference_sql(job),
        )
        return Store(spark, str(tmp_path / "out")).read("features").count()

    assert (
        ingest_and_count_features(
            0, {offset: offset % 13 / 1000 for offset in range(0, 600, 12)}
        )
        == 50
    )
    assert ingest_and_count_features(1, {301: 0.5}) == 60
    assert ingest_and_count_features(2, {240: None}) == 70


def test_malformed_files_are_quarantined_once(spark, tmp_path):
    file_rows = generate_edge_case_tables()["market_files"]
    output_dir = str(tmp_path / "out")
    deliver(tmp_path / "arrivals", "market_files", file_rows[:12])
    data_dir = deliver(tmp_path / "arrivals", "market_files", file_rows[6:])
    streams.stream_market_files(
        spark, data_dir, output_dir, schedule=ONE_FILE_PER_BATCH
    )
    quarantined_df = market_files.quarantine_table(Store(spark, output_dir)).read()
    assert_matches_sql(
        quarantined_df,
        deliver(tmp_path, "market_files", file_rows),
        MARKET_FILES_QUARANTINE,
    )


def test_csv_stream_accepts_new_columns_and_prefers_latest_file(spark, tmp_path):
    def ingest_csv(filename, mtime, content):
        (csv_dir / filename).write_text(content)
        os.utime(csv_dir / filename, (mtime, mtime))
        merged_df = streams.stream_market_files(
            spark, str(tmp_path), output_dir, csv_dir=str(csv_dir)
        )
        return sorted(merged_df.select("ticker", "close_price").collect())

    csv_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    now = time.time()
    csv_dir.mkdir()
    assert ingest_csv("new.csv", now, "Date,A_Close\n2025-01-02,2\n") == [("A", 2)]
    assert ingest_csv(
        "old.csv", now - 90 * 86_400, "B_Close,Date,A_Close\n5,2025-01-02,1\nbroken"
    ) == [("A", 2), ("B", 5)]
    store = Store(spark, output_dir)
    (bad_record,) = (
        store.read("quarantine").join(store.read("files"), "file_id").collect()
    )
    assert (
        bad_record.path.rpartition("/")[2],
        bad_record.line_no,
        bad_record.reason,
    ) == ("old.csv", 3, "cell_count")


def test_long_running_stream_logs_each_trade_exactly_once(spark, tmp_path):
    def make_plan(trade_id):
        return {
            "trade_id": trade_id,
            "account_id": 1,
            "planned_at": make_timestamp(),
            "entry_price": 100.0,
            "stop_price": 95.0,
        }

    data_dir = deliver(tmp_path, "trade_plans", [make_plan(1), {"trade_id": 9}])
    store = Store(spark, str(tmp_path / "out"))
    trigger = Schedule(refresh_seconds=5, follow=True)
    query = start(
        stream_table(spark, data_dir, "trade_plans"),
        store,
        trade_risk.log_trades,
        trigger,
    )
    try:
        wait_for_batch(query, 0)
        deliver(data_dir, "trade_plans", [make_plan(1), make_plan(2), {"trade_id": 9}])
        wait_for_batch(query, 1)
    finally:
        query.stop()
    logged_trades = (
        store.read("trade_log").select("trade_id", "position_size").collect()
    )
    assert sorted(logged_trades) == [(1, 200), (2, 200), (9, None)]
    assert trade_risk.risk_table(store).read().collect() == [(1, day(0), 2, 0, 2000.0)]


@pytest.mark.parametrize("seconds", [4, 61])
def test_rejects_out_of_range_refresh_interval(seconds):
    with pytest.raises(ValueError, match="from 5 to 60"):
        Schedule(refresh_seconds=seconds)


def wait_for_batch(query, batch_id):
    deadline = time.monotonic() + 120
    while not any(progress.batchId == batch_id for progress in query.recentProgress):
        assert query.isActive and time.monotonic() < deadline
        time.sleep(0.1)
