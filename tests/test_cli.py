"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from lendspark.cli import build_parser, main
from lendspark.plans.catalog import JOBS
from lendspark.workspace import configured
from tests.support import day, read_part_file_lines


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out)

    return run_command


def test_every_job_has_a_command():
    parser = build_parser()
    assert [
        parser.parse_args([name, "--data-dir", "in", "--output-dir", "out"]).job
        for name in JOBS
    ] == list(JOBS)


def test_report_is_persisted_and_listed_by_show(spark, run, small_data, tmp_path):
    summary = run("what_if_growth", "--data-dir", small_data, "--output-dir", tmp_path)
    assert (
        spark.read.parquet(*summary["outputs"]["result"])
        .select("growth_pct")
        .distinct()
        .count()
        == 3
    )
    assert run("show", "--output-dir", tmp_path) == summary


def test_wide_csv_to_allocations_end_to_end_using_printed_paths(spark, run, tmp_path):
    market_csv = tmp_path / "market.csv"
    lines = [
        f"{day(offset)},{1.05**offset},{0.95**offset},4000.0,900"
        for offset in range(60)
    ]
    market_csv.write_text(
        "\n".join(["Date,UP_Close,DOWN_Close,UP_Volume,DOWN_Volume", *lines])
    )
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": 25}):
        loaded = run(
            "load_market_and_rates",
            "--market-path",
            market_csv,
            "--output-dir",
            tmp_path / "loader",
        )["outputs"]
    assert len(list(Path(*loaded["rates_csv"]).glob("part-*"))) > 2
    trained = run(
        "train_on_rate_files",
        "--rates-path",
        *loaded["rates_csv"],
        "--trees",
        2,
        "--output-dir",
        tmp_path,
    )

    common_args = (
        "--market-path",
        *loaded["market"],
        "--model-dir",
        *trained["outputs"]["model"],
        "--total-inventory",
        500,
    )
    for job, rates_key, subdir in [
        ("forecast_and_allocate", "rates", ""),
        ("forecast_and_allocate", "rates_csv", ""),
        ("allocate_requests", "rates_csv", "request_id=0"),
    ]:
        outputs = run(
            job,
            *common_args,
            "--rates-path",
            *loaded[rates_key],
            "--output-dir",
            tmp_path / job,
        )["outputs"]
        csv_rows = [
            line.split(",")[::2]
            for line in read_part_file_lines(Path(*outputs["allocations_csv"], subdir))
        ]
        assert csv_rows == [
            ["Ticker", "AllocationShares"],
            ["UP", "100"],
            ["DOWN", "0"],
        ]
