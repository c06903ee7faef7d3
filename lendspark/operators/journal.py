"""Trade journal: plans tracked as positions until they hit their stop or target, and daily P&L per account."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from lendspark.functions.numeric import finite_or_null, total
from lendspark.functions.rolling import so_far
from lendspark.operators.calendar import Calendar, forward_fill_closes
from lendspark.operators.skew import GroupSizes
from lendspark.operators.trades import (
    PLAN_PRICES,
    has_ordered_prices,
    normalize_ticker,
    size_plans,
    with_outcomes,
)
from lendspark.workspace import materialize, spread

POSITION_METRICS = ("open_positions", "market_value", "open_cost")


def build_journal_entries(forms: DataFrame, bars: DataFrame) -> DataFrame:
    """Return every plan with its shares, cost, entry and exit. If it opens no position, ``reason`` is the first failed check."""
    plans = size_plans(
        forms,
        [
            "account_id",
            "ticker",
            "plan_date",
            *PLAN_PRICES,
            "trade_shares",
            "total_cost",
        ],
    )
    validation_rules = {
        "no_account": col("account_id").isNotNull(),
        "no_planning_time": col("plan_date").isNotNull(),
        "prices_out_of_order": has_ordered_prices(),
        "no_shares": col("trade_shares") > 0,
        "no_finite_cost": finite_or_null("total_cost").isNotNull(),
        "no_later_close": col("open_date").isNotNull(),
    }
    reason = coalesce(
        *(
            when(is_valid, None).otherwise(name)
            for name, is_valid in validation_rules.items()
        )
    )
    profit = col("trade_shares") * col("exit_price") - col("total_cost")
    outcomes_df = with_outcomes(
        plans, GroupSizes.measure(forms.select(normalize_ticker()), ["ticker"]), bars
    )
    return outcomes_df.withColumns({"realised_profit": profit, "reason": reason})


def compute_profit_history(
    positions: DataFrame, bars: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return each account's open positions, market value and P&L for every market date since its first position opened.

    Open-position metrics are recomputed for each date rather than accumulated, so closing a large position leaves
    no residual rounding error. Each account has one row per date, which bounds the window partition size.
    """
    account_window = Window.partitionBy("account_id").orderBy("day")
    fill_end_day = lead("day", 1, len(calendar) + 1).over(account_window) - 1
    cumulative_profit = F.sum("realised_profit").over(so_far(account_window))
    active_days_df = _aggregate_active_days(positions, bars, calendar).withColumns(
        {"until": fill_end_day, "realised_profit": cumulative_profit}
    )
    daily_df = active_days_df.withColumn("position", explode(sequence("day", "until")))
    is_inactive = col("position") > col("day")
    daily_df = daily_df.withColumns(
        {name: when(is_inactive, 0).otherwise(col(name)) for name in POSITION_METRICS}
    )
    open_profit = col("market_value") - col("open_cost")
    return daily_df.select(
        "account_id",
        calendar.date(col("position")).alias("bar_date"),
        "open_positions",
        "market_value",
        open_profit.alias("open_profit"),
        "realised_profit",
        (open_profit + col("realised_profit")).alias("total_profit"),
    )


def _aggregate_active_days(
    positions: DataFrame, bars: DataFrame, calendar: Calendar
) -> DataFrame:
    """Aggregate each account's metrics for the days (as calendar indexes) on which it holds or exits a position.

    Positions with the same ticker and dates are grouped into a lot, with its closes stored in one array. Lots are
    exploded into days only after repartitioning by account, to avoid shuffling one row per position and day.
    """
    open_day = col("opened")
    exit_day = col("sold")
    day = col("day")
    effective_exit_day = coalesce(
        calendar.position("exit_date"), lit(len(calendar) + 1)
    )
    indexed_df = positions.withColumns(
        {"opened": calendar.position("open_date"), "sold": effective_exit_day}
    )
    lots = materialize(
        indexed_df.groupBy("account_id", "ticker", open_day, exit_day).agg(
            count("*").alias("positions"),
            F.sum(col("trade_shares").cast("double")).alias("shares"),
            F.sum("total_cost").alias("cost"),
            F.sum("realised_profit").alias("profit"),
        )
    )
    sorted_closes = sort_array(collect_list(struct("position", "close_price")))[
        "close_price"
    ]
    closes = (
        forward_fill_closes(bars, calendar)
        .groupBy("ticker")
        .agg(sorted_closes.alias("closes"))
    )
    priced_lots = GroupSizes.measure(lots, ["ticker"]).lookup(lots, closes, "inner")
    # Salt skewed accounts by ticker so their lots stay distributed and are merged as partial aggregates.
    salt = when(GroupSizes.measure(lots, ["account_id"]).is_oversized(), col("ticker"))
    priced_lots = priced_lots.withColumns(
        {"closes": F.slice("closes", open_day, exit_day - open_day), "piece": salt}
    )
    active_days = explode(sequence(open_day, least(exit_day, lit(len(calendar)))))
    metric_cols = (
        col("positions"),
        col("shares") * get("closes", day - open_day),
        col("cost"),
    )
    open_aggs = (
        total(when(day < exit_day, metric)).alias(name)
        for name, metric in zip(POSITION_METRICS, metric_cols)
    )
    realised_profit = total(when(day == exit_day, col("profit"))).alias(
        "realised_profit"
    )
    daily_df = spread(priced_lots, "account_id", "piece").withColumn("day", active_days)
    return daily_df.groupBy("account_id", day).agg(*open_aggs, realised_profit)
