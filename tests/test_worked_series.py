"""Tests for bar and rate time series jobs against hand-calculated values and pandas/NumPy references."""

import math

import numpy as np
import pandas as pd
import pytest

from lendspark.plans import backtests, features, files, market, rates
from tests.support import (
    assert_same_rows,
    day,
    deliver,
    append_daily_bars,
    make_timestamp,
)

NAN = math.nan
SIDES = ("left", "right")
# Sine wave with one missing close, long enough to produce a crossover with the longest SMA window.
SINE_CLOSES = [
    None if i == 40 else 100 + 20 * math.sin(i / 9) + i % 3 for i in range(160)
]


def reference_sma_crossover(closes, short_window=5, long_window=20):
    price = pd.Series(closes, dtype=float).ffill()
    fast_sma = price.rolling(short_window).mean()
    slow_sma = price.rolling(long_window).mean()
    signal = (fast_sma - slow_sma > 1e-9 * slow_sma.abs()).astype(int)
    strategy_return = signal.shift() * price.pct_change(fill_method=None)
    growth = (1 + strategy_return.fillna(0)).cumprod()
    return pd.DataFrame(
        {
            "fast": fast_sma,
            "slow": slow_sma,
            "signal": signal,
            "earned": strategy_return,
            "growth": growth,
        }
    )


def reference_indicators(closes):
    price = pd.Series(closes, dtype=float).ffill()
    return price.pct_change(fill_method=None).rolling(10).std(), price.pct_change(
        5, fill_method=None
    )


def nan_to_none(values):
    return [None if value != value else value for value in values]


def write_sine_daily_bars(data_dir):
    return append_daily_bars(
        data_dir, [("A", offset, close, 1) for offset, close in enumerate(SINE_CLOSES)]
    )


def write_sine_intraday_bars(data_dir):
    """Write 100 sine wave bars on the first day and the rest on the next, plus a superseded version of one bar."""
    bars = [
        ("A", make_timestamp(*divmod(i, 100)), close, 1, make_timestamp(9))
        for i, close in enumerate(SINE_CLOSES)
    ]
    return deliver(
        data_dir,
        "intraday_bars",
        [*bars, ("A", make_timestamp(0, 30), 1.0, 1, make_timestamp(8))],
    )


def recorded(data_dir, **series):
    rows = [
        (ticker, day(offset), rate, make_timestamp())
        for ticker, daily_rates in series.items()
        for offset, rate in enumerate(daily_rates)
    ]
    return deliver(data_dir, "rate_history", rows)


def test_daily_backtest_matches_pandas_and_flat_prices_never_signal(spark, tmp_path):
    data_dir = append_daily_bars(write_sine_daily_bars(tmp_path), [("FLAT", 3, 0.1, 1)])
    expected = [
        (ticker, day(offset), *nan_to_none(row))
        for ticker, closes in {
            "A": SINE_CLOSES,
            "FLAT": [None] * 3 + [0.1] * 157,
        }.items()
        for offset, *row in reference_sma_crossover(closes).itertuples()
    ]
    assert_same_rows(backtests.sma_backtest(spark, data_dir).collect(), expected)


def test_window_sweep_matches_pandas(spark, tmp_path):
    expected = []
    for short_window, long_window in [
        (short_window, long_window)
        for short_window in (5, 10)
        for long_window in (20, 50, 100)
    ]:
        reference_pdf = reference_sma_crossover(SINE_CLOSES, short_window, long_window)
        entry_count = int((reference_pdf.signal.diff() == 1).sum())
        max_drawdown = (1 - reference_pdf.growth / reference_pdf.growth.cummax()).max()
        expected.append(
            (
                "A",
                short_window,
                long_window,
                reference_pdf.growth.iloc[-1],
                entry_count,
                int(reference_pdf.signal.sum()),
                max_drawdown,
            )
        )
    assert_same_rows(
        backtests.sma_window_sweep(spark, write_sine_daily_bars(tmp_path)).collect(),
        expected,
    )


def test_intraday_backtest_compounds_across_days(spark, tmp_path):
    reference_pdf = reference_sma_crossover(SINE_CLOSES).assign(
        entry=lambda pdf: pdf.signal.diff() == 1
    )
    bars_by_day = enumerate([reference_pdf[:100], reference_pdf[100:]])
    expected = [
        ("A", day(offset), len(bars), int(bars.entry.sum()), bars.growth.iloc[-1])
        for offset, bars in bars_by_day
    ]
    assert_same_rows(
        backtests.intraday_sma_backtest(
            spark, write_sine_intraday_bars(tmp_path)
        ).collect(),
        expected,
    )


def test_intraday_rate_windows_span_day_boundaries(spark, tmp_path):
    volatility, momentum = reference_indicators(SINE_CLOSES)
    rows = (
        rates.intraday_borrow_rates(spark, write_sine_intraday_bars(tmp_path))
        .orderBy("bar_ts")
        .collect()
    )
    assert [row.base_rate for row in rows] == pytest.approx(
        nan_to_none(0.05 * volatility + 0.03 * momentum)
    )
    assert [row.borrow_rate for row in rows[:10]] == [None] * 10
    assert np.std(
        [row.borrow_rate - row.base_rate for row in rows[10:]]
    ) == pytest.approx(0.002, rel=0.2)


def test_tracking_and_calibration_match_known_linear_model(spark, tmp_path):
    volatility, momentum = reference_indicators(SINE_CLOSES)
    proxy = 0.05 * volatility + 0.03 * momentum
    actual = 0.001 + 0.2 * volatility - 0.1 * momentum
    data_dir = recorded(write_sine_daily_bars(tmp_path), A=actual, NO_BARS=[0.5] * 20)
    errors = (proxy - actual).dropna()
    expected = (
        "A",
        150,
        errors.mean(),
        math.sqrt((errors**2).mean()),
        proxy.corr(actual),
    )
    assert_same_rows(rates.proxy_rate_tracking(spark, data_dir).collect(), [expected])
    assert rates.proxy_weight_calibration(spark, data_dir).first() == pytest.approx(
        (150, 0.001, 0.2, -0.1, 0, 1), abs=1e-7
    )


def test_flat_prices_yield_null_correlation_and_weights(spark, tmp_path):
    data_dir = recorded(
        append_daily_bars(tmp_path, [("A", offset, 5.0, 1) for offset in range(12)]),
        A=[0.0] * 10 + [3.0, 4.0],
    )
    assert_same_rows(
        rates.proxy_rate_tracking(spark, data_dir).collect(),
        [("A", 2, -3.5, math.sqrt(12.5), None)],
    )
    assert rates.proxy_weight_calibration(spark, data_dir).collect() == [
        (2, None, None, None, None, None)
    ]


def test_resample_starts_weeks_on_monday_and_uses_last_valid_close(spark, tmp_path):
    bars = [
        ("A", 26, 1.0, 10),
        ("A", 30, 9.0, 1),
        ("A", 30, 2.0, -1, 1),
        ("A", 32, NAN, 5),
        ("A", 33, None, None),
    ]
    assert sorted(
        market.bar_resample(spark, append_daily_bars(tmp_path, bars)).collect()
    ) == [
        ("1mo", "A", day(0), 2.0, 9, 2),
        ("1mo", "A", day(31), None, 5, 2),
        ("1wk", "A", day(26), 2.0, 14, 3),
        ("1wk", "A", day(33), None, None, 1),
    ]


def test_intraday_resample_uses_half_open_intervals(spark, tmp_path):
    bars = [(0, 1.0, 1), (299, 2.0, 2), (300, NAN, None), (3600, 4.0, 8)]
    data_dir = deliver(
        tmp_path,
        "intraday_bars",
        [
            ("A", make_timestamp(0, second), *values, make_timestamp(5))
            for second, *values in bars
        ],
    )
    resampled_df = market.intraday_resample(spark, data_dir)
    actual_df = resampled_df.selectExpr(
        "interval_minutes",
        "unix_seconds(period_start) % 86400",
        "close_price",
        "volume",
        "bars",
    )
    assert sorted(actual_df.collect()) == [
        (5, 0, 2.0, 3, 2),
        (5, 300, None, None, 1),
        (5, 3600, 4.0, 8, 1),
        (60, 0, 2.0, 3, 3),
        (60, 3600, 4.0, 8, 1),
    ]


def test_bar_revisions_exclude_unchanged_versions(spark, tmp_path):
    versions = [
        (8.0, 1),
        (8.0, 1),
        (0.0, 1),
        (3.0, 1),
        (NAN, 1),
        (None, 1),
        (None, None),
    ]
    data_dir = append_daily_bars(
        tmp_path,
        [
            ("A", 0, *values, fetch_offset)
            for fetch_offset, values in enumerate(versions)
        ]
        * 2,
    )
    assert sorted(
        market.bar_revisions(spark, data_dir)
        .drop("ticker", "bar_date", "fetched_at")
        .collect()
    ) == [
        (3, 8.0, 0.0, 1, 1, 0.0),
        (4, 0.0, 3.0, 1, 1, None),
        (5, 3.0, None, 1, 1, None),
        (7, None, None, 1, None, None),
    ]


def test_ticker_universe_uses_byte_order_and_counts_calendar_gaps(spark, tmp_path):
    bars = [
        ("a", 0, 1.0, 1),
        ("a", 4, NAN, 1),
        ("a", 9, 1.0, 1),
        ("Z", 2, None, 1),
        ("É", 2, 0.0, 1),
    ]
    assert sorted(
        market.ticker_universe(spark, append_daily_bars(tmp_path, bars)).collect()
    ) == [
        ("Z", 1, 1, 0, None, None, None),
        ("a", 2, 3, 2, day(0), day(9), 2),
        ("É", 3, 1, 1, day(2), day(2), 0),
    ]


def test_reconciliation_covers_only_dates_with_valid_intraday_close(spark, tmp_path):
    append_daily_bars(
        tmp_path,
        [
            ("A", 0, 10.0, 1),
            ("A", 1, 10.0, 1),
            ("DAILY", 0, 5.0, 1),
            ("ZERO", 0, 0.0, 1),
        ],
    )
    intraday_bars = [
        ("A", 0, 1, 9.0),
        ("A", 0, 2, 11.0),
        ("A", 0, 3, None),
        ("A", 1, 1, NAN),
        ("LIVE", 0, 1, 2.0),
    ]
    intraday_bars = [
        (ticker, make_timestamp(*offsets), close, 1, make_timestamp(2))
        for ticker, *offsets, close in [*intraday_bars, ("ZERO", 0, 1, 1.0)]
    ]
    assert_same_rows(
        market.daily_intraday_reconcile(
            spark, deliver(tmp_path, "intraday_bars", intraday_bars)
        ).collect(),
        [
            ("A", day(0), "both", 11.0, 10.0, 0.1),
            ("DAILY", day(0), "daily_only", None, 5.0, None),
            ("LIVE", day(0), "live_only", 2.0, None, None),
            ("ZERO", day(0), "both", 1.0, 0.0, None),
        ],
    )


def test_quarantine_reports_first_failure_per_invalid_line(spark, tmp_path):
    # These files are intentionally malformed.
    lines = [
        "2025-01-05,1,x",
        "",
        "2025-02-30,n/a",
        "2025-02-30,n/a,",
        "2025-01-02,inf,",
        *["2025-01-03,,"] * 2,
    ]
    file_contents = [
        "\ufeffDate,A_Close,Note\r\n" + "\r\n".join(lines),
        None,
        "date,A,A",
        "Date,A,A\nbad",
        "Date",
    ]
    data_dir = deliver(
        tmp_path,
        "market_files",
        [
            (file_id, make_timestamp(), content)
            for file_id, content in enumerate(file_contents)
        ],
    )
    assert sorted(files.market_files_quarantine(spark, data_dir).collect()) == [
        (0, 4, "cell_count", lines[2]),
        (0, 5, "bad_date", lines[3]),
        (0, 6, "bad_number", lines[4]),
        (0, 8, "date_order", lines[6]),
        (1, 1, "empty_file", None),
        (2, 1, "no_date_column", "date,A,A"),
        (3, 1, "repeated_column", "Date,A,A"),
    ]


def test_positional_split_holds_out_last_ticker_not_latest_dates(spark, tmp_path):
    data_dir = recorded(
        tmp_path, b=[1.0] * 12, B=[1.0] * 13, BROKEN=[1.0] * 9 + [NAN] + [1.0] * 9
    )
    keys = [("B", 9), ("B", 10), ("B", 11), ("B", 12), ("b", 9), ("b", 10), ("b", 11)]
    splits = zip(keys, range(1, 8), ["train"] * 5 + ["test"] * 2)
    expected = [
        (ticker, day(offset), row_no, split)
        for (ticker, offset), row_no, split in splits
    ]
    assert sorted(features.positional_split(spark, data_dir).collect()) == expected


def test_naive_forecast_can_have_negative_r_squared(spark, tmp_path):
    data_dir = recorded(tmp_path, A=[0.0] * 9 + [2.0, 0.0], FLAT=[1.0] * 11)
    expected = [
        ("ticker", "A", 2, 4.0, 2.0, -3.0),
        ("ticker", "FLAT", 2, 0.0, 0.0, None),
    ]
    expected.append(("all", "", 4, 2.0, math.sqrt(2), -3.0))
    assert_same_rows(
        features.naive_forecast_metrics(spark, data_dir).collect(), expected
    )


def test_per_ticker_regression_requires_three_pairs_and_nonzero_variance(
    spark, tmp_path
):
    series = {
        "LINE": [0.0, 1.0, 3.0, 7.0, None, 10.0, None],
        "FEW": [1.0, 2.0, 4.0],
        "SAME": [1.0, 1.0, 1.0, 5.0],
    }
    assert_same_rows(
        features.per_ticker_rate_models(
            spark, recorded(tmp_path, **series, NO_PAIR=[1.0, None, 1.0])
        ).collect(),
        [
            ("LINE", 3, 1.0, 2.0, 0.0, day(5), 21.0),
            ("FEW", 2, None, None, None, day(2), None),
            ("SAME", 3, None, None, None, day(3), None),
        ],
    )


def test_previous_rank_can_be_outside_top_ten(spark, tmp_path):
    tied_rates = {f"T{i:02}": [-1.0] for i in range(11)}
    rows = sorted(
        rates.top_rates_by_date(
            spark, recorded(tmp_path, **tied_rates, UP=[-2.0, 5.0], NEW=[None, 6.0])
        ).collect()
    )
    assert rows[:10] == [(day(0), i + 1, f"T{i:02}", -1.0, None) for i in range(10)]
    assert rows[10:] == [(day(1), 1, "NEW", 6.0, None), (day(1), 2, "UP", 5.0, 12)]


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_feature_drift_approximates_exact_ks_statistic(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    features_by_date = dict(
        list(
            features.rate_features(spark, data_dir)
            .toArrow()
            .to_pandas()
            .groupby("rate_date")
        )
    )
    baseline_pdf = (
        features.next_day_training_set(spark, data_dir)
        .where("split = 'train'")
        .toArrow()
        .to_pandas()
    )
    rows = features.feature_drift(spark, data_dir).collect()
    assert len(rows) == 5 * len(features_by_date)
    for row in rows:
        current, baseline = (
            features_by_date[row.rate_date][row.feature_name],
            baseline_pdf[row.feature_name],
        )
        assert row[2:6] == pytest.approx(
            (len(current), len(baseline), current.mean(), baseline.mean())
        )
        current, baseline = np.sort(current.round(10)), np.sort(baseline.round(10))
        cdf_diffs = [
            current.searchsorted(current, side) / len(current)
            - baseline.searchsorted(current, side) / len(baseline)
            for side in SIDES
        ]
        assert row.drift == pytest.approx(np.abs(cdf_diffs).max(), abs=0.002)
