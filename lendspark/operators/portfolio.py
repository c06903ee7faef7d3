"""Portfolio risk of each account's planned trades, estimated by historical simulation."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lag,
    lit,
    posexplode_outer,
    size,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
)

from lendspark.functions.numeric import finite_or_null, relative_change
from lendspark.operators.calendar import Calendar, calendar_window, forward_fill_closes
from lendspark.operators.skew import GroupSizes
from lendspark.operators.trades import size_plans
from lendspark.workspace import materialize, spread

# Value at risk and expected shortfall use the worst 1/N of days (20 gives a 95% confidence level).
DAYS_PER_TAIL_DAY = 20


def compute_historical_risk(
    forms: DataFrame, bars: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute portfolio value and daily profit mean, standard deviation and tail risk per account with plans in known tickers.

    Each ticker's returns are stored in one array, bounded by the calendar length. The arrays are exploded only
    after repartitioning by account, which avoids shuffling a row per holding and day.
    """
    value = finite_or_null(col("trade_shares") * col("entry_price")).alias("value")
    plans = size_plans(forms, ["account_id", "ticker", "trade_shares", "entry_price"])
    holdings = materialize(
        plans.select("account_id", "ticker", value)
        .dropna()
        .groupBy("account_id", "ticker")
        .agg(count("*").alias("plans"), F.sum("value").alias("value"))
    )
    holding_returns = GroupSizes.measure(holdings, ["ticker"]).lookup(
        holdings, _collect_return_series(bars, calendar), "inner"
    )
    # Salt oversized accounts by ticker to avoid skew. The aggregation merges their partial sums.
    salt = when(
        GroupSizes.measure(holdings, ["account_id"]).is_oversized(), col("ticker")
    )
    daily_profits = (
        spread(holding_returns.withColumn("piece", salt), "account_id", "piece")
        .select(
            "account_id",
            "plans",
            "value",
            posexplode_outer("returns").alias("day", "daily_return"),
        )
        .groupBy("account_id", "day")
        .agg(
            F.sum("plans").alias("plans"),
            F.sum("value").alias("value"),
            F.sum(col("value") * col("daily_return")).alias("profit"),
        )
    )
    tail_days = math.ceil((len(calendar) - 1) / DAYS_PER_TAIL_DAY)
    accounts = daily_profits.groupBy("account_id").agg(
        F.max("plans").alias("plans"),
        F.max("value").alias("portfolio_value"),
        count("day").alias("days"),
        avg("profit").alias("mean_profit"),
        stddev_samp("profit").alias("profit_sd"),
        F.slice(sort_array(collect_list("profit")), 1, tail_days).alias("worst"),
    )
    tail_loss = aggregate("worst", lit(0.0), lambda acc, profit: acc - profit)
    return accounts.withColumns(
        {
            "value_at_risk": 0 - try_element_at("worst", lit(-1)),
            "expected_shortfall": try_divide(tail_loss, size("worst")),
        }
    ).drop("worst")


def _collect_return_series(bars: DataFrame, calendar: Calendar) -> DataFrame:
    """Collect each ticker's ``returns`` into an array covering every date but the first. Missing returns become 0."""
    daily_return = relative_change(
        "close_price", lag("close_price").over(calendar_window())
    )
    indexed_return = when(
        col("position") > 1,
        struct("position", coalesce(daily_return, lit(0.0)).alias("change")),
    )
    closes = forward_fill_closes(bars, calendar).withColumn("dated", indexed_return)
    return closes.groupBy("ticker").agg(
        sort_array(collect_list("dated"))["change"].alias("returns")
    )
