"""Jobs that size, aggregate, validate and review planned trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendspark.operators import journal, portfolio, trades
from lendspark.operators.versions import get_current_daily_bars
from lendspark.plans.inputs import load_daily_market
from lendspark.publishing import quarantine
from lendspark.sources.store import Store
from lendspark.sources.tables import (
    SCHEMAS,
    read_parquet_with_schema,
    read_table,
    get_table_path,
)
from lendspark.workspace import materialize


def trade_risk_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each planned trade's recommended position size, reward-to-risk ratio and total cost including fees."""
    columns = [
        "unit_risk",
        "position_size",
        "risk_reward",
        "trade_shares",
        "total_cost",
    ]
    return trades.size_plans(read_table(spark, data_dir, "trade_plans"), columns)


def account_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each account's money at risk and planned value, and count its plans that risk over 2 percent."""
    return trades.compute_account_risk(
        read_table(spark, data_dir, "trade_plans"),
        read_table(spark, data_dir, "accounts"),
    )


def account_diversification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how diversified each account's planned purchases are across tickers."""
    return trades.compute_diversification(read_table(spark, data_dir, "trade_plans"))


def planned_portfolio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the volatility and tail risk of each account's planned portfolio by historical simulation.

    The tail is the worst 5% of days: ``value_at_risk`` is its smallest loss and ``expected_shortfall`` its mean loss.
    """
    return portfolio.compute_historical_risk(
        read_table(spark, data_dir, "trade_plans"), *load_daily_market(spark, data_dir)
    )


def trade_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pre-trade checks on every plan: trend, stop, capital, and a reward-to-risk ratio of at least 2."""
    return trades.evaluate_checklist(
        read_table(spark, data_dir, "trade_plans"), *load_daily_market(spark, data_dir)
    )


def trade_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each plan's entry price with the latest intraday price as of ``planned_at``."""
    raw_intraday_bars = read_table(spark, data_dir, "intraday_bars")
    return trades.check_entry_prices(
        read_table(spark, data_dir, "trade_plans"), raw_intraday_bars
    )


def trade_liquidity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the plans that exceed 5 percent of their ticker's average daily volume before the planning date."""
    return trades.check_liquidity(
        read_table(spark, data_dir, "trade_plans"), *load_daily_market(spark, data_dir)
    )


def trade_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate plans against later closes: whether the stop or target hit first, and the realised reward-to-risk."""
    bars = get_current_daily_bars(read_table(spark, data_dir, "daily_bars"))
    return trades.review_outcomes(read_table(spark, data_dir, "trade_plans"), bars)


def account_profit_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    plans_path: str | None = None,
    market_path: str | None = None,
) -> DataFrame:
    """Compute each account's market value and P&L per market date, holding every position until its stop or target.

    A position opens at its total cost on its ticker's first close after the planning date, regardless of account
    capital. It is marked to market at the last known close and sold with no exit fees. Writes the positions to
    ``journal``, unopened plans and their reasons to ``unopened_plans``, and the result to ``account_days`` atomically.
    """
    raw_plans = read_parquet_with_schema(
        spark,
        plans_path or get_table_path(data_dir, "trade_plans"),
        SCHEMAS["trade_plans"],
    )
    bars, calendar = load_daily_market(spark, data_dir, market_path)
    closes = materialize(bars.select("ticker", "bar_date", "close_price").dropna())
    entries = materialize(journal.build_journal_entries(raw_plans, closes))
    is_position = col("reason").isNull()
    with Store(spark, output_dir).transaction() as store:
        quarantine(
            store,
            "unopened_plans",
            entries.filter(~is_position).select("trade_id", "account_id", "reason"),
        )
        positions = store.write("journal", entries.filter(is_position).drop("reason"))
        return store.write(
            "account_days", journal.compute_profit_history(positions, closes, calendar)
        )
