"""Micro-batch handler that logs planned trades and updates each account's daily capital at risk."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, lit, unix_date

from lendspark.functions.dates import year_month_key
from lendspark.operators.calendar import Calendar
from lendspark.operators.skew import semi_join
from lendspark.operators.trades import risk_aggregates, size_plans
from lendspark.sources.keyed_table import DerivedTable
from lendspark.sources.store import Store

ACCOUNT_DAY_KEYS = ["account_id", "plan_date"]
TRADE_LOG_COLUMNS = [
    "ticker",
    "planned_at",
    "entry_price",
    "stop_price",
    "target_price",
    "risk_pct",
    "unit_risk",
    "position_size",
    "trade_shares",
]
NULL_DATE_PARTITION = 0


def risk_table(store: Store) -> DerivedTable:
    """Return the table of risk totals per account and UTC plan date."""
    return DerivedTable(
        store, "daily_risk", year_month_key("plan_date"), ACCOUNT_DAY_KEYS
    )


def log_trades(store: Store, forms: DataFrame) -> None:
    """Append trades not yet in ``trade_log`` and recompute risk totals for the affected accounts and dates."""
    month = coalesce(year_month_key("plan_date"), lit(NULL_DATE_PARTITION))
    plans = size_plans(forms, [*ACCOUNT_DAY_KEYS, *TRADE_LOG_COLUMNS])
    # A resubmitted trade has the same plan date, so deduplication only needs to scan the batch's date range.
    batch_months, batch_days = plans.agg(
        collect_set(month.cast("string")), collect_set(unix_date("plan_date"))
    ).first()
    calendar = Calendar(tuple(sorted(batch_days)))
    in_date_range = (
        col("plan_date").between(calendar.date(1), calendar.last_date())
        | col("plan_date").isNull()
    )
    if "trade_log" in store:
        plans = plans.join(
            store.read("trade_log", batch_months).filter(in_date_range),
            "trade_id",
            "left_anti",
        )
    written_partitions = store.append("trade_log", plans, month, sort_by="plan_date")
    affected_keys = store.read_folders("trade_log", written_partitions.values()).select(
        *ACCOUNT_DAY_KEYS
    )
    affected_plans = semi_join(
        store.read("trade_log", written_partitions).filter(in_date_range), affected_keys
    )
    risk_table(store).upsert(
        affected_plans.groupBy(*ACCOUNT_DAY_KEYS).agg(*risk_aggregates())
    )
