"""Tests for CSV export and import, including malformed and edge-case input files."""

from pathlib import Path

import pytest

from lendspark.operators.market import backfill
from lendspark.operators.versions import newest_file_rows
from lendspark.plans import chain, desk, features, files, steps
from lendspark.plans.inputs import load_rates_by_request
from lendspark.plans.market import market_backfill_merge
from lendspark.plans.rates import load_market_and_rates
from lendspark.sources.csv_lines import CsvFiles
from lendspark.sources.market_csv import market_rows, pivot_to_wide
from lendspark.sources.rate_csv import verify_rates_csv, write_and_verify_rates_csv
from lendspark.sources.store import Store
from lendspark.sources.tables import read_table
from lendspark.workspace import configured
from tests.support import (
    assert_same_rows,
    day,
    deliver,
    append_daily_bars,
    read_part_file_lines,
    make_timestamp,
)


@pytest.fixture
def tiny_market(tmp_path):
    records = [
        ("BRK.B", 0, 1.5, 10),
        ("BRK.B", 1, None, 2**62 + 1),
        ("A_B", 1, 2.25, None),
        ("OTHER", 2, 9.0, 9),
    ]
    columns = ("ticker", "bar_date", "close_price", "volume", "fetched_at")
    bars = [
        dict(zip(columns, (ticker, day(offset), *values, make_timestamp())))
        for ticker, offset, *values in records
    ]
    deliver(tmp_path, "daily_bars", bars)
    deliver(tmp_path, "watchlist", [("BRK.B",), ("A_B",), ("NONE",)])
    return deliver(tmp_path, "fetch_requests", [(1, None, None), (2, ["NONE"], 12)])


def test_export_writes_one_wide_file_per_request_with_bars(
    spark, tiny_market, tmp_path
):
    output_dir = str(tmp_path / "missing" / "folder")
    for _ in range(2):
        assert files.market_data_export(spark, tiny_market, output_dir).count() == 6
    (part_file,) = Path(Store(spark, output_dir).path("market_csv")).glob("*/part-*")
    wide_rows = steps.market_to_wide(spark, tiny_market).orderBy("bar_date").collect()
    assert (part_file.parent.name, part_file.suffix) == ("request_id=1", ".csv")
    assert part_file.read_text().splitlines() == [row.line for row in wide_rows]
    assert part_file.read_text().splitlines() == [
        "Date,A_B_Close,BRK.B_Close,NONE_Close,A_B_Volume,BRK.B_Volume,NONE_Volume",
        "2025-01-01,,1.5,,,10,",
        f"2025-01-02,2.25,,,,{2**62 + 1},",
    ]


def test_export_import_round_trip_is_idempotent(spark, tmp_path):
    def export_and_import():
        assert {
            row.ticker
            for row in files.market_data_export(
                spark, data_dir, f"{tmp_path}/out"
            ).collect()
        } == tickers
        return sorted(
            files.market_files_import(
                spark, "", csv_dir=f"{tmp_path}/out/market_csv"
            ).collect()
        )

    unescaped_tickers = {"A%B", "C;D", 'E"F', " G\\", "#"}
    tickers = unescaped_tickers | {"H,I", "H%2CI", "J\nK"}
    append_daily_bars(tmp_path, [(ticker, 0, 1.0, 1) for ticker in tickers])
    data_dir = deliver(
        deliver(tmp_path, "watchlist", []), "fetch_requests", [(7, sorted(tickers), 1)]
    )
    imported = export_and_import()
    assert {row.ticker for row in imported} == unescaped_tickers | {
        "H%2CI",
        "H%252CI",
        "J%0AK",
    }
    assert export_and_import() == imported


def test_weekly_rates_use_resampled_bars(spark, tmp_path):
    # Day 5 is a Monday. Wednesday closes rise 10% each week; the Monday and null Thursday closes must be ignored.
    week = [(5, 1.0, 7), (7, 100.0, -2), (8, None, None)]
    bars = [
        ("A", 7 * n + date, close and close * 1.1**n, volume)
        for n in range(11)
        for date, close, volume in week
    ]
    deliver(append_daily_bars(tmp_path, bars), "watchlist", [("A",)])
    data_dir = deliver(tmp_path, "fetch_requests", [(1, None, None)])
    expected = [
        (day(5 + 7 * n), 0.03 * (1.1**5 - 1) if n == 10 else None) for n in range(11)
    ]
    weekly_df = load_market_and_rates(spark, data_dir, interval="1wk")
    assert_same_rows(weekly_df.select("bar_date", "base_rate").collect(), expected)

    intervals_df = files.interval_market_and_rates(spark, data_dir, f"{tmp_path}/out")
    assert_same_rows(
        intervals_df.filter("bar_interval = '1wk'")
        .select("period_start", "base_rate")
        .collect(),
        expected,
    )
    monthly_rows = (
        intervals_df.filter("bar_interval = '1mo'")
        .select("period_start", "close_price", "volume")
        .collect()
    )
    assert_same_rows(
        monthly_rows,
        [
            (day(0), 133.1, 20),
            (day(31), 100 * 1.1**7, 20),
            (day(59), 100 * 1.1**10, 15),
        ],
    )
    weekly_partition = (
        f"{Store(spark, f'{tmp_path}/out').path('market_csv_1wk')}/request_id=1"
    )
    assert read_part_file_lines(weekly_partition)[:2] == [
        "Date,A_Close,A_Volume",
        "2025-01-06,100.0,5",
    ]
    with pytest.raises(ValueError, match="1d, 1wk, 1mo"):
        files.market_data_export(spark, data_dir, interval="1h")


def test_missing_required_column_raises(spark, small_data, tmp_path):
    (tmp_path / "closes.csv").write_text("Date,A_Close\n2025-01-01,1\n")
    with pytest.raises(ValueError, match="no_volume_column"):
        desk.baseline_forecast_and_allocate(
            spark, "", market_path=f"{tmp_path}/closes.csv"
        )
    with pytest.raises(
        ValueError, match="lacks the columns bar_date, close_price, volume"
    ):
        desk.baseline_forecast_and_allocate(
            spark, "", market_path=f"{small_data}/rate_history.parquet"
        )
    with pytest.raises(ValueError, match="lacks the columns borrow_rate"):
        chain.train_on_rate_files(
            spark, f"{tmp_path}/model", rates_path=f"{small_data}/daily_bars.parquet"
        )
    with pytest.raises(Exception, match="CSV header"):
        features.rate_features(spark, "", rates_path=f"{tmp_path}/closes.csv").collect()


def test_pivot_orders_close_columns_before_volume_columns(spark, tiny_market):
    wide_df = pivot_to_wide(
        steps.field_project(spark, tiny_market), ["NONE", "BRK.B", "A_B"]
    )
    assert (
        wide_df.columns
        == "Date A_B_Close BRK.B_Close NONE_Close A_B_Volume BRK.B_Volume NONE_Volume".split()
    )
    assert sorted(wide_df.collect()) == [
        (day(0), None, 1.5, None, None, 10, None),
        (day(1), 2.25, None, None, None, 2**62 + 1, None),
    ]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [
        "A_Volume,Date,A_Close",
        *(f"{i},{day(i)},1" if i % 7 else "" for i in range(2, 900)),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "any name.csv").write_bytes("\r\n".join(lines).encode())
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "301"}):
        assert CsvFiles.from_folder(spark, str(tmp_path / "in")).pieces.count() > 40
        rows = files.market_files_import(
            spark, "", str(tmp_path / "out"), csv_dir=str(tmp_path / "in")
        ).collect()
    (source_file,) = Store(spark, str(tmp_path / "out")).read("files").collect()
    assert source_file.path.endswith("any name.csv")
    assert {row.file_id for row in rows} == {source_file.file_id}
    assert sorted((row.line_no, row.volume) for row in rows) == [
        (i, i) for i in range(2, 900) if i % 7
    ]


def test_writes_one_sorted_rate_file_per_market_file(spark, small_data, tmp_path):
    rates = sorted(
        files.borrow_rates_from_files(spark, small_data, str(tmp_path)).collect(),
        key=lambda row: row.row_no,
    )
    csv_dir = Store(spark, str(tmp_path)).path("rates_csv")
    for file_id in {row.file_id for row in rates}:
        assert_rate_file(
            f"{csv_dir}/file_id={file_id}",
            [row for row in rates if row.file_id == file_id],
        )


def test_multi_file_rates_are_keyed_by_request_or_rejected(spark, tmp_path):
    csv_text = "\n".join(
        ["Date,A_Close", *(f"{day(offset)},{offset + 1}" for offset in range(12))]
    )
    data_dir = deliver(
        tmp_path,
        "market_files",
        [(4, make_timestamp(), csv_text), (9, make_timestamp(), csv_text)],
    )
    written_df = files.borrow_rates_from_files(spark, data_dir, f"{tmp_path}/out")
    expected = written_df.select("file_id", "bar_date", "borrow_rate").collect()
    for output_name in ("rates", "rates_csv"):
        rates_df = load_rates_by_request(spark, f"{tmp_path}/out/{output_name}")
        assert_same_rows(
            rates_df.select("request_id", "rate_date", "borrow_rate").collect(),
            expected,
        )
        with pytest.raises(ValueError, match="for each file_id"):
            features.rate_features(
                spark, "", rates_path=f"{tmp_path}/out/{output_name}"
            )
    partition_dir = f"{Store(spark, f'{tmp_path}/out').path('rates_csv')}/file_id=9"
    assert load_rates_by_request(spark, partition_dir).groupBy(
        "request_id"
    ).count().collect() == [(0, 12)]


def test_loader_writes_sorted_rate_file_and_verification_detects_mismatch(
    spark, small_data, tmp_path
):
    rates_df = load_market_and_rates(spark, small_data, str(tmp_path))
    store = Store(spark, str(tmp_path))
    assert store.read("market").columns == [
        "ticker",
        "bar_date",
        "close_price",
        "volume",
    ]
    assert_rate_file(store.path("rates_csv"), rates_df.orderBy("row_no").collect())
    other = write_and_verify_rates_csv(
        rates_df.withColumn("borrow_rate", rates_df.base_rate), f"{store.root}/other"
    )
    with pytest.raises(OSError, match="do not hold the rates"):
        verify_rates_csv(spark, store.path("rates_csv"), other)


def test_skipped_rate_files_and_lines_are_counted(spark, awkward_data, tmp_path):
    files.rate_feeds_union(spark, awkward_data, str(tmp_path))
    assert Store(spark, str(tmp_path)).notes["reports"] == {
        "skipped_files": {
            "no_date_column": 2,
            "missing_column": 1,
            "repeated_column": 1,
        },
        "skipped_lines": {"bad_date": 1, "cell_count": 1, "empty_ticker": 1},
    }


def test_backfill_merge_is_idempotent(spark, awkward_data):
    merged_df = market_backfill_merge(spark, awkward_data)
    archive_df = market_rows(
        CsvFiles.from_archive(read_table(spark, awkward_data, "market_files")),
        keep=["written_at"],
    )
    assert {row.action for row in merged_df.collect()} == {
        "kept",
        "inserted",
        "repaired",
    }
    assert_same_rows(
        backfill(
            merged_df, newest_file_rows(archive_df.dropna(subset="close_price"))
        ).collect(),
        merged_df.collect(),
    )


def assert_rate_file(csv_dir, expected_rows):
    header, *lines = read_part_file_lines(csv_dir)
    records = [line.split(",") for line in lines if line != header]
    assert header == "Date,Ticker,SyntheticBorrowRate"
    assert [
        (date, ticker, float(rate) if rate else None) for date, ticker, rate in records
    ] == [(str(row.bar_date), row.ticker, row.borrow_rate) for row in expected_rows]
