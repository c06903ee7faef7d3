"""Tests for the trade journal and daily account P&L against hand-calculated values."""

import pytest

from lendspark.plans.trades import account_profit_history
from lendspark.sources.store import Store
from tests.support import (
    Stopped,
    day,
    deliver,
    append_daily_bars,
    make_timestamp,
    crash_at_commit,
)

CLOSES = {
    "A": [10.0, 11.0, None, 15.0, 9.0, 9.0],
    "B": [5.0, None, 4.0, 0.0],
    "C": [1.0] * 7,
}
PLAN = {
    "account_id": 1,
    "ticker": "A",
    "planned_at": make_timestamp(0, 60),
    "entry_price": 10.0,
    "stop_price": 9.0,
    "target_price": 14.0,
    "shares": 10,
    "commission": 2.0,
    "slippage_pct": 0.0,
}
POSITIONS = [
    {},
    {"ticker": " b", "entry_price": 5.0, "stop_price": -1.0, "shares": 4},
    {"account_id": 2, "planned_at": make_timestamp(3)},
]
INVALID_PLANS_BY_REASON = {
    "no_account": {"account_id": None},
    "no_planning_time": {"planned_at": None},
    "prices_out_of_order": {"stop_price": float("nan")},
    "no_shares": {"shares": 0},
    "no_finite_cost": {"entry_price": 1e308, "target_price": 1.5e308},
    "no_later_close": {"planned_at": make_timestamp(5)},
}


def write_inputs(data_dir, plan_overrides):
    bars = [
        (ticker, offset, close, 1)
        for ticker, closes in CLOSES.items()
        for offset, close in enumerate(closes)
    ]
    plans = [
        {**PLAN, "trade_id": trade_id, **overrides}
        for trade_id, overrides in enumerate(plan_overrides)
    ]
    return deliver(append_daily_bars(data_dir, bars), "trade_plans", plans * 2)


def test_positions_are_opened_marked_to_market_and_closed(spark, tmp_path):
    data_dir = write_inputs(tmp_path, [*POSITIONS, *INVALID_PLANS_BY_REASON.values()])
    output_dir = str(tmp_path / "out")
    assert sorted(account_profit_history(spark, data_dir, output_dir).collect()) == [
        (1, day(1), 1, 110, 8, 0, 8),
        (1, day(2), 2, 126, 2, 0, 2),
        *((1, day(offset), 1, 0, -22, 48, 26) for offset in range(3, 7)),
        *((2, day(offset), 0, 0, 0, -12, -12) for offset in range(4, 7)),
    ]
    store = Store(spark, output_dir)
    journal_df = store.read("journal").select(
        "ticker", "total_cost", "open_date", "outcome", "exit_date", "exit_price"
    )
    assert sorted(journal_df.collect()) == [
        ("A", 102, day(1), "target", day(3), 15),
        ("A", 102, day(4), "stop", day(4), 9),
        ("B", 22, day(2), "open", None, None),
    ]
    assert [
        row.reason for row in sorted(store.read("unopened_plans").collect())
    ] == list(INVALID_PLANS_BY_REASON)
    assert store.notes["reports"]["unopened_plans"] == dict.fromkeys(
        INVALID_PLANS_BY_REASON, 1
    )


def test_large_closed_position_causes_no_precision_loss_in_later_open_totals(
    spark, tmp_path
):
    data_dir = write_inputs(
        tmp_path, [{"shares": 2**62}, {"shares": 2**62}, POSITIONS[1]]
    )
    assert max(account_profit_history(spark, data_dir).collect())[:5] == (
        1,
        day(6),
        1,
        0,
        -22,
    )


def test_rerun_replaces_outputs_atomically(spark, tmp_path):
    def count_output_rows():
        return [
            Store(spark, output_dir).read(name).count()
            for name in ("journal", "account_days")
        ]

    first_dir = write_inputs(tmp_path / "a", POSITIONS)
    second_dir = write_inputs(tmp_path / "b", POSITIONS[2:])
    output_dir = str(tmp_path / "out")
    path_kwargs = {"plans_path": f"{second_dir}/trade_plans.parquet"}
    account_profit_history(spark, first_dir, output_dir)
    with pytest.raises(Stopped), crash_at_commit(1):
        account_profit_history(spark, first_dir, output_dir, **path_kwargs)
    assert count_output_rows() == [3, 9]
    account_profit_history(
        spark,
        "unused",
        output_dir,
        **path_kwargs,
        market_path=f"{second_dir}/daily_bars.parquet",
    )
    assert count_output_rows() == [1, 3]
