"""Micro-batch handler that incrementally updates the feature table as rates arrive."""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    dayofmonth,
    lit,
    struct,
    when,
)

from lendspark.functions.dates import year_month_key
from lendspark.functions.rolling import so_far
from lendspark.operators.features import (
    FEATURE_WINDOW_ROWS,
    rate_date_window,
    with_features,
)
from lendspark.operators.skew import semi_join
from lendspark.operators.versions import latest_rate_loads
from lendspark.sources.keyed_table import DerivedTable, KeyedTable
from lendspark.sources.store import Store
from lendspark.workspace import materialize

# A row's features depend on this many preceding rows, so a changed rate also affects this many following rows.
FEATURE_LOOKBACK_ROWS = FEATURE_WINDOW_ROWS - 1


def rates_table(store: Store) -> KeyedTable:
    """Return the table holding the most recently loaded version of each rate."""
    return KeyedTable(store, "rates", year_month_key("rate_date"), latest_rate_loads)


def read_stored_features(store: Store) -> DataFrame:
    """Read the feature table. Rows containing a null act as tombstones and are filtered out."""
    return _features_table(store).read().dropna()


def update_features(store: Store, loads: DataFrame) -> None:
    """Upsert a batch of rates and recompute features for every row whose window includes one of them."""
    rates = rates_table(store)
    changed_keys = rates.upsert(loads).rows.select(
        "ticker", "rate_date", lit(True).alias("is_changed")
    )
    affected_months = materialize(_find_affected_month_ranges(store, changed_keys))
    partitions = [
        str(month) for (month,) in affected_months.select("month").distinct().collect()
    ]
    context_rates = semi_join(
        rates.read(partitions).withColumn("month", year_month_key("rate_date")),
        affected_months,
    )
    flagged_rates = context_rates.select("ticker", "rate_date", "borrow_rate").join(
        changed_keys, ["ticker", "rate_date"], "left"
    )
    is_affected = (
        F.count("is_changed").over(
            rate_date_window().rowsBetween(-FEATURE_LOOKBACK_ROWS, 0)
        )
        > 0
    )
    updated_features = (
        with_features(flagged_rates)
        .withColumn("is_changed", is_affected)
        .filter("is_changed")
        .drop("is_changed")
    )
    _features_table(store).upsert(updated_features)


def _features_table(store: Store) -> DerivedTable:
    return DerivedTable(
        store, "features", year_month_key("rate_date"), ["ticker", "rate_date"]
    )


def _find_affected_month_ranges(store: Store, changed_keys: DataFrame) -> DataFrame:
    """Return the contiguous months covering each ticker's changes plus ``FEATURE_LOOKBACK_ROWS`` rows on each side.

    Gaps between rows can be arbitrarily long, so rows are counted from ``coverage``, which holds one bitmap
    of days per ticker and month. The search expands outward from the batch's months until, on each side,
    every ticker either has enough rows or has no more history.
    """
    coverage = KeyedTable(store, "coverage", col("month"), _merge_bitmaps)
    histories = KeyedTable(store, "histories", lit(0), _merge_month_ranges)
    # Both tables are derived from the rates, so rebuild both if the histories table is missing.
    if histories.name not in store:
        store.drop(coverage.name)
    unindexed_rates = (
        changed_keys if coverage.name in store else rates_table(store).read()
    )
    day_bit = call_function("shiftleft", lit(1).cast("long"), dayofmonth("rate_date"))
    upsert_result = coverage.upsert(
        unindexed_rates.select(
            "ticker", year_month_key("rate_date").alias("month"), day_bit.alias("days")
        )
    )
    histories.upsert(_get_month_ranges(upsert_result.rows, col("month")))
    history_ranges = histories.read().select(
        "ticker", struct("first", "last").alias("history")
    )
    changed_ranges = _get_month_ranges(changed_keys, year_month_key("rate_date")).join(
        history_ranges, "ticker"
    )

    month = col("month")
    side = col("side")
    row_count = bit_count("days")
    stored_months = set(map(int, store.folders(coverage.name)))
    batch_months = set(map(int, upsert_result.partitions))
    for margin in (4**exponent for exponent in count()):
        min_month, max_month = (
            min(batch_months, default=0) - margin,
            max(batch_months, default=0) + margin,
        )
        partitions = [
            str(month_key)
            for month_key in stored_months
            if min_month <= month_key <= max_month
        ]
        coverage_df = coverage.read(partitions).join(changed_ranges, "ticker")
        coverage_df = coverage_df.withColumn(
            "side",
            (month > col("last")).cast("int") - (month < col("first")).cast("int"),
        )
        if (
            len(partitions) == len(stored_months)
            or _find_tickers_missing_context(
                coverage_df, min_month, max_month
            ).isEmpty()
        ):
            break
    outward_window = so_far(Window.partitionBy("ticker", "side").orderBy(side * month))
    distances_df = coverage_df.withColumn(
        "rows_between", F.sum(row_count).over(outward_window) - row_count
    )
    return distances_df.filter(
        (side == 0) | (col("rows_between") < FEATURE_LOOKBACK_ROWS)
    ).select("ticker", "month")


def _find_tickers_missing_context(
    coverage_df: DataFrame, min_month: int, max_month: int
) -> DataFrame:
    """Return tickers with fewer than ``FEATURE_LOOKBACK_ROWS`` rows on a side that still has unread history."""

    def has_too_few_rows(side: int) -> Column:
        return (
            F.sum(when(col("side") == side, bit_count("days")).otherwise(0))
            < FEATURE_LOOKBACK_ROWS
        )

    needs_earlier = has_too_few_rows(-1) & (F.min("history.first") < min_month)
    needs_later = has_too_few_rows(1) & (F.max("history.last") > max_month)
    return (
        coverage_df.groupBy("ticker")
        .agg((needs_earlier | needs_later).alias("is_short"))
        .filter("is_short")
    )


def _get_month_ranges(df: DataFrame, month: Column) -> DataFrame:
    return _merge_month_ranges(
        df.select("ticker", month.alias("first"), month.alias("last"))
    )


def _merge_month_ranges(spans: DataFrame) -> DataFrame:
    return spans.groupBy("ticker").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def _merge_bitmaps(coverage: DataFrame) -> DataFrame:
    return coverage.groupBy("ticker", "month").agg(bit_or("days").alias("days"))
