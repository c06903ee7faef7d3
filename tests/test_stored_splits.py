"""Tests for column pruning on stored train/test splits, which training scans many times."""

import re
from unittest.mock import patch

import pytest

from lendspark.operators.features import split_by_position
from lendspark.operators.model import TreeSettings
from lendspark.plans import training
from lendspark.plans.catalog import JOBS
from tests.support import day, deliver, append_daily_bars, make_timestamp

TREE_SETTINGS = TreeSettings(trees=3)


@pytest.fixture
def history(tmp_path):
    """Write synthetic rate history and daily bars, and return the data directory."""
    keys = [(ticker, offset) for ticker in "ABC" for offset in range(30)]
    deliver(
        tmp_path,
        "rate_history",
        [
            (ticker, day(offset), offset % 7 / 100, make_timestamp())
            for ticker, offset in keys
        ],
    )
    return append_daily_bars(
        tmp_path, [(ticker, offset, 50.0, 10**7) for ticker, offset in keys]
    )


@pytest.fixture
def columns_read(capsys):
    def get_scanned_columns(df):
        df.explain("formatted")
        return set(
            re.findall(
                r"(\w+):",
                "".join(re.findall(r"ReadSchema: (.*)", capsys.readouterr().out)),
            )
        )

    return get_scanned_columns


def test_positional_split_scans_only_selected_columns(spark, history, columns_read):
    split_df = training.ModelSpec(spark, history).split_rows()
    assert columns_read(split_df.select("momentum")) == {"momentum"}


@pytest.mark.parametrize("percent", [0, 20, 30, 50, 100])
def test_positional_split_boundary_can_fall_within_a_date(spark, percent):
    keys = [
        ("A", day(5)),
        ("A", day(6)),
        ("B", None),
        *[("B", day(1))] * 4,
        ("B", day(2)),
        *[("C", day(0))] * 2,
    ]
    split_df = split_by_position(
        spark.createDataFrame(keys[::-1], "ticker string, rate_date date"), percent
    )
    expected = [
        (*key, "train" if position < percent // 10 else "test")
        for position, key in enumerate(keys)
    ]
    assert sorted(map(tuple, split_df.collect()), key=str) == sorted(expected, key=str)


def test_next_day_model_prunes_feature_columns_when_reading_dates_and_errors(
    spark, history, tmp_path, columns_read
):
    split_df = training.ModelSpec(spark, history, label=training.NEXT_DAY).split_rows()
    assert columns_read(split_df.select("split")) == {"rate_date", "next_date"}
    predictions_df = JOBS["next_day_rate_model"](
        spark, history, model_dir=str(tmp_path / "model"), settings=TREE_SETTINGS
    )
    assert columns_read(predictions_df) == {
        "ticker",
        "rate_date",
        "borrow_rate",
        "next_rate",
        "predicted_rate",
    }


def test_daily_job_reports_new_model_accuracy_without_materializing_scored_history(
    spark, history, tmp_path
):
    daily_spec, reference_spec = (
        training.ModelSpec(spark, history, str(tmp_path / name), TREE_SETTINGS)
        for name in ("daily", "alone")
    )
    with patch.object(
        training,
        "as_columns",
        side_effect=AssertionError("stored scores that nobody reads"),
    ):
        assert (
            JOBS["forecast_and_allocate"](
                spark, history, model_dir=daily_spec.folder, settings=TREE_SETTINGS
            ).count()
            == 3
        )
    expected = reference_spec.train()[1].select("rmse", "r2").first().asDict()
    assert daily_spec.store().notes["reports"]["held_out_accuracy"] == pytest.approx(
        expected, rel=1e-12
    )
