"""Tests for trade calculators and scenario projections against hand-computed examples."""

import pytest

from lendspark.plans import scenarios, trades
from tests.support import assert_same_rows, day, deliver, make_timestamp


def make_plan(trade_id, **overrides):
    return {
        "trade_id": trade_id,
        "entry_price": 100.0,
        "stop_price": 95.0,
        "target_price": 110.0,
        **overrides,
    }


def test_position_sizing_applies_defaults(spark, tmp_path):
    plans = [
        make_plan(1),
        make_plan(1),
        make_plan(2, stop_price=105.0),
        make_plan(3, stop_price=None),
        make_plan(4, shares=10),
    ]
    assert_same_rows(
        trades.trade_risk_sheet(
            spark, deliver(tmp_path, "trade_plans", plans)
        ).collect(),
        [
            (1, 5.0, 200.0, 2.0, 200, 20_030.0),
            (2, 0.01, 100_000.0, 1_000.0, 100_000, 10_010_010.0),
            (3, None, None, None, None, None),
            (4, 5.0, 200.0, 2.0, 10, 1_011.0),
        ],
    )


def test_diversification_normalizes_tickers(spark, tmp_path):
    purchases = [("A", 20), (" a", 10), ("B", 10), ("C", -5), (None, 99)]
    plans = [
        make_plan(index, account_id=1, ticker=ticker, shares=shares)
        for index, (ticker, shares) in enumerate(purchases)
    ]
    summary_df = trades.account_diversification(
        spark, deliver(tmp_path, "trade_plans", plans)
    )
    assert summary_df.collect() == [(1, 2, 4_000, 0.75, 1.6)]


def test_checklist_passes_only_with_known_uptrend(spark, tmp_path):
    bars = [
        {
            "ticker": "A",
            "bar_date": day(offset),
            "close_price": 80.0 + offset,
            "fetched_at": make_timestamp(),
        }
        for offset in range(25)
    ]
    deliver(tmp_path, "daily_bars", bars)
    plans = [
        make_plan(offset, ticker="A", planned_at=make_timestamp(offset))
        for offset in (19, 20)
    ]
    plans.append(
        make_plan(
            21,
            ticker="A",
            planned_at=make_timestamp(21),
            shares=5_000,
            target_price=101.0,
        )
    )
    assert sorted(
        trades.trade_checklist(spark, deliver(tmp_path, "trade_plans", plans)).collect()
    ) == [
        (19, None, True, True, True, False),
        (20, True, True, True, True, True),
        (21, True, True, False, False, False),
    ]


def test_price_check_uses_latest_close_at_or_before_plan_time(spark, tmp_path):
    closes = {10: 80.0, 20: None, 30: 125.0}
    deliver(
        tmp_path,
        "intraday_bars",
        [
            ("A", make_timestamp(0, second), close, 1, make_timestamp(9))
            for second, close in closes.items()
        ],
    )
    plans = [
        make_plan(second, ticker=" a ", planned_at=make_timestamp(0, second))
        for second in (9, 10, 29, 30)
    ]
    checks_df = trades.trade_price_check(spark, deliver(tmp_path, "trade_plans", plans))
    assert_same_rows(
        checks_df.select("trade_id", "entry_gap_pct").collect(),
        [(9, None), (10, 25.0), (29, 25.0), (30, -20.0)],
    )


def test_trade_outcomes_use_only_closes_after_plan_date(spark, tmp_path):
    closes = {offset: 100.0 for offset in range(90)} | {2: 90.0, 70: 115.0}
    bars = [
        {
            "ticker": "A",
            "bar_date": day(offset),
            "close_price": close,
            "fetched_at": make_timestamp(),
        }
        for offset, close in closes.items()
    ]
    deliver(tmp_path, "daily_bars", bars)
    plans = [
        make_plan(offset, ticker="A", planned_at=make_timestamp(offset))
        for offset in (1, 2, 70, 89)
    ]
    assert sorted(
        trades.trade_outcomes(spark, deliver(tmp_path, "trade_plans", plans)).collect()
    ) == [
        (1, "stop", day(2), 90.0, -2.0),
        (2, "target", day(70), 115.0, 3.0),
        (70, "open", None, None, None),
        (89, "no_data", None, None, None),
    ]


def test_compounded_values_can_go_negative_and_zero_stays_zero(spark, tmp_path):
    deliver(tmp_path, "accounts", [(1, 100.0, None)])
    returns = [
        (1, "crash", 1, 0.1),
        (1, "crash", 3, -1.5),
        (1, "ruin", 1, -1.0),
        (1, "ruin", 2, 9.0),
    ]
    data_dir = deliver(tmp_path, "scenario_returns", returns)
    path_rows = (
        scenarios.compound_paths(spark, data_dir)
        .orderBy("scenario", "step_no")
        .collect()
    )
    assert [row.path_value for row in path_rows] == pytest.approx(
        [100, 110, -55, 100, 0, 0]
    )
    assert scenarios.scenario_outlook(spark, data_dir).first() == pytest.approx(
        (1, 100, 2, -27.5)
    )
    assert scenarios.scenario_risk(spark, data_dir).first() == pytest.approx(
        (1, 2, 1, -55, -55, 165)
    )


def test_what_if_growth_applies_defaults(spark, tmp_path):
    growth_df = scenarios.what_if_growth(
        spark, deliver(tmp_path, "accounts", [(1, None, None)])
    ).orderBy("growth_pct")
    assert [row.future_value for row in growth_df.collect()] == pytest.approx(
        [105_000, 110_000, 115_000]
    )
