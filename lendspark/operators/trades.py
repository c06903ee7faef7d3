"""Position sizing, risk aggregation and market checks for planned trades."""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    flatten,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_seconds,
    transform,
    translate,
    trim,
    try_divide,
    when,
)

from lendspark.functions import trades
from lendspark.functions.dates import utc_date
from lendspark.functions.limits import Limits
from lendspark.functions.numeric import (
    finite_or_null,
    relative_change,
    total,
    truncate_to_long,
)
from lendspark.functions.running import running_last
from lendspark.operators.calendar import Calendar, calendar_window, forward_fill_closes
from lendspark.operators.crossover import with_crossover_signal
from lendspark.operators.liquidity import with_trailing_volume
from lendspark.operators.series import Series
from lendspark.operators.skew import GroupSizes
from lendspark.operators.versions import current_live_bars, nullify_non_finite

# Defaults for fields left empty on the planning form.
FORM_DEFAULTS = {
    "capital": 100_000.0,
    "risk_pct": 1.0,
    "commission": 10.0,
    "slippage_pct": 0.1,
}
PLAN_PRICES = ("entry_price", "stop_price", "target_price")
MAX_PRUDENT_RISK_PCT = 2
MIN_PRUDENT_REWARD_RATIO = 2
BARS_PER_CHUNK = 16


def normalize_ticker() -> Column:
    """Trim and uppercase a user-entered ticker. Only ASCII spaces and a-z are affected."""
    return translate(trim("ticker"), ascii_lowercase, ascii_uppercase).alias("ticker")


def size_plans(forms: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return one row per trade, with unit_risk, position_size, risk_reward, trade_shares and total_cost.

    Pass ``columns`` to prune all other columns except trade_id before the deduplication shuffle.
    """
    entry = col("entry_price")
    risk = col("unit_risk")
    shares = col("trade_shares")
    sized = (
        nullify_non_finite(forms)
        .fillna(FORM_DEFAULTS)
        .withColumns(
            {"ticker": normalize_ticker(), "plan_date": utc_date("planned_at")}
        )
        .withColumn("unit_risk", trades.unit_risk(entry, col("stop_price")))
        .withColumn(
            "position_size", trades.position_size(col("capital"), col("risk_pct"), risk)
        )
        .withColumn(
            "risk_reward", trades.reward_risk_ratio(entry, col("target_price"), risk)
        )
        .withColumn(
            "trade_shares", coalesce("shares", truncate_to_long(col("position_size")))
        )
        .withColumn(
            "total_cost",
            trades.total_cost(shares, entry, col("commission"), col("slippage_pct")),
        )
    )
    return (sized.select("trade_id", *columns) if columns else sized).distinct()


def risk_aggregates() -> list[Column]:
    """Return the aggregate expressions for sized plans: trades, over_two_pct and money_at_risk."""
    return [
        count("*").alias("trades"),
        count_if(col("risk_pct") > MAX_PRUDENT_RISK_PCT).alias("over_two_pct"),
        total(col("trade_shares") * col("unit_risk")).alias("money_at_risk"),
    ]


def compute_account_risk(forms: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute total risk, planned value and risk as a fraction of capital for each account with plans."""
    columns = ["account_id", "risk_pct", "entry_price", "unit_risk", "trade_shares"]
    plans = size_plans(forms.dropna(subset="account_id"), columns)
    planned_value = total(col("trade_shares") * col("entry_price")).alias(
        "planned_value"
    )
    totals = plans.groupBy("account_id").agg(*risk_aggregates(), planned_value)
    funded_accounts = accounts.filter(finite_or_null("capital") > 0).select(
        "account_id", "capital"
    )
    risk_share = (col("money_at_risk") / col("capital")).alias("risk_share")
    return totals.join(funded_accounts, "account_id", "left").select(
        *totals.columns, risk_share
    )


def compute_diversification(forms: DataFrame) -> DataFrame:
    """Measure how diversified each account's planned purchases are across tickers.

    ``effective_tickers`` is the number of equally weighted holdings with the same concentration:
    the inverse of the Herfindahl index (the sum of squared weights).
    """
    plans = size_plans(
        forms, ["account_id", "ticker", "entry_price", "trade_shares"]
    ).dropna()
    purchases = plans.filter(
        (col("ticker") != "") & (col("entry_price") > 0) & (col("trade_shares") > 0)
    )
    holdings = purchases.groupBy("account_id", "ticker").agg(
        F.sum(col("trade_shares") * col("entry_price")).alias("value")
    )
    return holdings.groupBy("account_id").agg(
        count("*").alias("tickers"),
        F.sum("value").alias("planned_value"),
        (F.max("value") / F.sum("value")).alias("largest_share"),
        try_divide(F.sum("value") ** 2, F.sum(col("value") ** 2)).alias(
            "effective_tickers"
        ),
    )


def check_entry_prices(forms: DataFrame, raw_live_bars: DataFrame) -> DataFrame:
    """Compare each plan's entry price with the last live price at or before its planning time.

    This as-of join unions plans with their ticker's bars in time order and forward-fills the last quote.
    """
    priced_bars = current_live_bars(raw_live_bars).dropna(subset="close_price")
    quotes = priced_bars.select(
        "ticker",
        col("bar_ts").alias("at"),
        lit(False).alias("is_plan"),
        lit(0).cast("long").alias("trade_id"),
        "close_price",
    )
    # Plans without a timestamp go to the null-ticker group, which has no quotes.
    ticker_key = when(col("planned_at").isNotNull(), normalize_ticker()).alias("ticker")
    plans = size_plans(forms, ["ticker", "planned_at", "entry_price"]).select(
        ticker_key,
        coalesce("planned_at", timestamp_seconds(lit(0))).alias("at"),
        lit(True).alias("is_plan"),
        "trade_id",
        "entry_price",
    )
    ticker_sizes = GroupSizes.measure(
        forms.select(ticker_key).union(raw_live_bars.select("ticker")), ["ticker"]
    )
    timeline = Series.of(
        quotes.unionByName(plans, allowMissingColumns=True),
        ticker_sizes,
        ["at", "is_plan", "trade_id"],
    )
    filled_timeline = timeline.running(
        market_ts=running_last(when(~col("is_plan"), col("at"))),
        market_price=running_last("close_price"),
    )
    gap_pct = 100 * relative_change("entry_price", "market_price")
    return filled_timeline.rows.filter("is_plan").select(
        "trade_id", "market_ts", "market_price", gap_pct.alias("entry_gap_pct")
    )


def check_liquidity(
    forms: DataFrame,
    bars: DataFrame,
    calendar: Calendar,
    fraction: float = Limits().liquidity_fraction,
) -> DataFrame:
    """Flag plans larger than ``fraction`` of the average daily volume before their planning date."""
    plans = size_plans(forms, ["ticker", "plan_date", "trade_shares"])
    plan_keys = forms.select(
        normalize_ticker(), utc_date("planned_at").alias("plan_date")
    )
    volumes = with_trailing_volume(
        plan_keys.dropna().distinct(), bars, calendar, through=date_sub("plan_date", 1)
    )
    over_limit = col("trade_shares") > fraction * col("avg_daily_volume")
    plans_with_volume = GroupSizes.measure(plan_keys, ["ticker"]).lookup(
        plans, volumes, also_on=["plan_date"]
    )
    return plans_with_volume.select(
        "trade_id", "trade_shares", "avg_daily_volume", over_limit.alias("over_limit")
    )


def evaluate_checklist(
    forms: DataFrame, bars: DataFrame, calendar: Calendar
) -> DataFrame:
    """Run four pre-trade checks on each plan. A check that cannot be evaluated is null, and the plan is not ready.

    The trend is the crossover signal on the last market date before the planning date.
    """
    numeric_cols = ["capital", "entry_price", "stop_price", "risk_reward", "total_cost"]
    plans = size_plans(forms, ["ticker", "plan_date", *numeric_cols])
    plans = plans.withColumn("position", calendar.position(date_sub("plan_date", 1)))
    trend_is_up = when(col("sma_long").isNotNull(), col("long_signal") == 1).alias(
        "trend_is_up"
    )
    trends = with_crossover_signal(
        forward_fill_closes(bars, calendar), calendar_window()
    ).select("ticker", "position", trend_is_up)
    checks = {
        "trend_is_up": col("trend_is_up"),
        "stop_is_below_entry": col("stop_price") < col("entry_price"),
        "capital_suffices": col("total_cost") <= col("capital"),
        "reward_suffices": col("risk_reward") >= MIN_PRUDENT_REWARD_RATIO,
    }
    is_ready = coalesce(reduce(and_, checks.values()), lit(False))
    ticker_sizes = GroupSizes.measure(forms.select(normalize_ticker()), ["ticker"])
    checked_plans = ticker_sizes.lookup(
        plans, trends.hint("merge"), also_on=["position"]
    ).withColumns(checks)
    return checked_plans.select("trade_id", *checks, is_ready.alias("is_ready"))


def has_ordered_prices() -> Column:
    """Return a predicate for plans where stop price < entry price < target price."""
    entry, stop, target = map(col, PLAN_PRICES)
    return (stop < entry) & (entry < target)


def review_outcomes(forms: DataFrame, bars: DataFrame) -> DataFrame:
    """For each valid plan, find the first close after its planning date that hit its stop or target."""
    plans = size_plans(forms, ["ticker", "plan_date", *PLAN_PRICES, "unit_risk"])
    plans = plans.filter(col("plan_date").isNotNull() & has_ordered_prices())
    realised_ratio = trades.reward_risk_ratio(
        col("entry_price"), col("exit_price"), col("unit_risk")
    )
    outcomes = with_outcomes(
        plans, GroupSizes.measure(forms.select(normalize_ticker()), ["ticker"]), bars
    )
    return outcomes.select(
        "trade_id",
        "outcome",
        "exit_date",
        "exit_price",
        realised_ratio.alias("realised_ratio"),
    )


def with_outcomes(
    plans: DataFrame, ticker_sizes: GroupSizes, bars: DataFrame
) -> DataFrame:
    """Add open_date (the date of the first later close), outcome, exit_date and exit_price to sized plans.

    To avoid a many-to-many join with bars, each plan joins to one row: its ticker's price history, split
    into chunks whose lows and highs show which may contain an exit. At most two chunks are then scanned,
    since only the first can be a false positive, with the price hit on or before the planning date.
    """
    stop, target, plan_date = map(col, ("stop_price", "target_price", "plan_date"))

    def may_contain_exit(chunk: Column) -> Column:
        return (chunk["last_date"] > plan_date) & (
            (chunk["low"] <= stop) | (chunk["high"] >= target)
        )

    def is_exit(bar: Column) -> Column:
        return (bar["bar_date"] > plan_date) & (
            (bar["close_price"] <= stop) | (bar["close_price"] >= target)
        )

    candidate_bars = flatten(
        F.slice(F.filter("stretches", may_contain_exit), 1, 2)["bars"]
    )
    exit_price = col("exit.close_price")
    outcome = (
        when(exit_price <= stop, "stop")
        .when(exit_price >= target, "target")
        .when(col("last_priced") > plan_date, "open")
        .otherwise("no_data")
    )
    first_chunk = get(
        F.filter("stretches", lambda chunk: chunk["last_date"] > plan_date), 0
    )
    return (
        ticker_sizes.lookup(plans, _collect_price_histories(bars))
        .withColumn("exit", get(F.filter(candidate_bars, is_exit), 0))
        .select(
            *plans.columns,
            get(
                F.filter(
                    first_chunk["bars"]["bar_date"], lambda date: date > plan_date
                ),
                0,
            ).alias("open_date"),
            outcome.alias("outcome"),
            col("exit.bar_date").alias("exit_date"),
            exit_price.alias("exit_price"),
        )
    )


def _collect_price_histories(bars: DataFrame) -> DataFrame:
    """Collect each ticker's priced bars (at most one per day) into one row, chunked in the ``stretches`` column."""

    def summarise_chunk(chunk: Column) -> Column:
        return struct(
            array_max(chunk["bar_date"]).alias("last_date"),
            array_min(chunk["close_price"]).alias("low"),
            array_max(chunk["close_price"]).alias("high"),
            chunk.alias("bars"),
        )

    chunk_starts = sequence(lit(1), size("bars"), lit(BARS_PER_CHUNK))
    chunks = transform(
        chunk_starts, lambda start: F.slice("bars", start, BARS_PER_CHUNK)
    )
    return (
        bars.dropna(subset="close_price")
        .repartition("ticker")
        .groupBy("ticker")
        .agg(
            sort_array(collect_list(struct("bar_date", "close_price"))).alias("bars"),
            F.max("bar_date").alias("last_priced"),
        )
        .select(
            "ticker",
            "last_priced",
            transform(chunks, summarise_chunk).alias("stretches"),
        )
    )
