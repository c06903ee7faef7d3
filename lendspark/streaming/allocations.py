"""Micro-batch handlers that update model-based, baseline and per-book allocations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    pmod,
    row_number,
    trunc,
    xxhash64,
    year,
)

from lendspark.functions.dates import year_month_key
from lendspark.functions.limits import Limits
from lendspark.functions.numeric import last_known
from lendspark.operators import books
from lendspark.operators.allocation import allocate
from lendspark.operators.calendar import Calendar, prune_history
from lendspark.operators.features import (
    FEATURE_WINDOW_ROWS,
    FEATURES,
    RECENT_DATES,
    build_feature_rows,
    filter_latest_date,
)
from lendspark.operators.liquidity import VOLUME_WINDOW_DATES, with_latest_liquidity
from lendspark.operators.model import Scorer, rank_predictions, score
from lendspark.operators.proxy_rates import BASELINE_DATES, compute_baseline_forecast
from lendspark.operators.skew import GroupSizes
from lendspark.operators.versions import (
    current_candidates,
    get_current_daily_bars,
    latest_rate_loads,
)
from lendspark.publishing import publish_allocations, report_reason_counts
from lendspark.sources.keyed_table import UpsertResult, DerivedTable, KeyedTable
from lendspark.sources.store import Store
from lendspark.streaming.features import rates_table
from lendspark.workspace import materialize

# The bucket count is fixed at store creation; changing this setting does not affect existing stores.
BOOK_BUCKETS_KEY = "spark.lendspark.bookBuckets"
DEFAULT_BOOK_BUCKETS = 16


def refresh_model_allocations(
    store: Store, batch: DataFrame, model: Scorer | None, limits: Limits
) -> None:
    """Upsert a batch of unioned rates and bars, then overwrite ``predictions`` and the allocations together."""
    rates = rates_table(store)
    bars = _bars_table(store)
    rate_updates = batch.dropna(subset="rate_date").select(
        "ticker", "rate_date", "borrow_rate", "loaded_at"
    )
    latest_features = _compute_latest_features(rates, rates.upsert(rate_updates))
    bar_calendar = _extend_calendar(
        store, bars.upsert(batch.dropna(subset="bar_date")), "bar_date"
    )

    scored = score(model, latest_features).drop(*FEATURES)
    recent_bars = _read_recent_partitions(bars, bar_calendar, VOLUME_WINDOW_DATES)
    predictions = store.write(
        "predictions",
        rank_predictions(with_latest_liquidity(scored, recent_bars, bar_calendar)),
    )
    publish_allocations(store, predictions, limits)


def refresh_baseline_allocations(
    store: Store, deliveries: DataFrame, limits: Limits
) -> None:
    """Upsert a batch of daily bars and overwrite the baseline (model-free) allocations.

    Older bars are only needed to forward-fill the close of a halted ticker. ``month_closes`` stores the
    last close per ticker and month, and is read instead of the bars for months before the rate window.
    """
    bars = _bars_table(store)
    upsert_result = bars.upsert(deliveries)
    calendar = _extend_calendar(store, upsert_result, "bar_date")

    affected_bars = bars.touched_by(
        upsert_result, "ticker", month=trunc("bar_date", "month")
    )
    month_closes = DerivedTable(
        store, "month_closes", year("month"), ["ticker", "month"]
    )
    last_close = last_known("close_price", "bar_date").alias("close_price")
    month_closes.upsert(affected_bars.groupBy("ticker", "month").agg(last_close))

    window_start = calendar.start_of_last(BASELINE_DATES)
    older_closes = month_closes.read().filter(
        col("month") < trunc(calendar.date(window_start), "month")
    )
    recent_bars = _read_recent_partitions(bars, calendar, BASELINE_DATES)
    compacted_history = recent_bars.unionByName(
        older_closes.withColumnRenamed("month", "bar_date"), allowMissingColumns=True
    )
    forecast = compute_baseline_forecast(
        bars.read(), calendar, prune_history(compacted_history, calendar, window_start)
    )
    predictions = with_latest_liquidity(
        forecast, _read_recent_partitions(bars, calendar, VOLUME_WINDOW_DATES), calendar
    )
    publish_allocations(store, predictions, limits)


def book_allocations_table(store: Store) -> DerivedTable:
    """Return the table of current candidates, each with its ``allocation_shares`` or a rejection ``reason``."""
    return DerivedTable(
        store, "allocations", _book_bucket(store), ["book_id", "ticker"]
    )


def reallocate_books(store: Store, submissions: DataFrame, settings: DataFrame) -> None:
    """Upsert a batch of submissions and recompute allocations for the affected books."""
    candidates = KeyedTable(
        store, "candidates", _book_bucket(store), current_candidates, sort_by="book_id"
    )
    affected_candidates = materialize(
        candidates.touched_by(
            candidates.upsert(submissions.drop("last_close")), "book_id"
        )
    )
    group_sizes = GroupSizes.measure(affected_candidates, ["book_id"])
    validated = materialize(
        books.validate_candidates(affected_candidates, settings, group_sizes)
    )
    results = allocate(books.filter_accepted(validated), group_sizes).unionByName(
        books.filter_rejected(validated), allowMissingColumns=True
    )
    book_allocations_table(store).upsert(
        results.select(
            "book_id",
            "ticker",
            "submitted_at",
            "predicted_rate",
            "allocation_shares",
            "reason",
        )
    )
    report_reason_counts(store, "dropped_candidates", books.filter_rejected(validated))


def _book_bucket(store: Store) -> Column:
    configured_buckets = int(
        store.spark.conf.get(BOOK_BUCKETS_KEY, str(DEFAULT_BOOK_BUCKETS))
    )
    return pmod(
        xxhash64("book_id"),
        lit(store.notes.setdefault("book_buckets", configured_buckets)),
    )


def _compute_latest_features(
    rates: KeyedTable, upsert_result: UpsertResult
) -> DataFrame:
    """Return the feature rows for the latest date that has any.

    ``rate_tails`` stores each ticker's most recent rates, enough to compute all features for the last
    several dates. The full history is scanned only if no ticker has features on those dates.
    """
    store = rates.store
    calendar = _extend_calendar(store, upsert_result, "rate_date")
    if "rate_tails" in store:
        known_rates = latest_rate_loads(
            store.read("rate_tails").unionByName(upsert_result.rows)
        )
    else:
        known_rates = rates.read()
    recency_rank = row_number().over(
        Window.partitionBy("ticker").orderBy(desc("rate_date"))
    )
    recent_rates = store.write(
        "rate_tails",
        known_rates.withColumn("age", recency_rank)
        .filter(col("age") <= RECENT_DATES)
        .drop("age"),
    )
    first_covered_date = calendar.date(
        calendar.start_of_last(RECENT_DATES - FEATURE_WINDOW_ROWS + 1)
    )
    latest_features = filter_latest_date(
        build_feature_rows(recent_rates.drop("loaded_at")).filter(
            col("rate_date") >= first_covered_date
        )
    )
    return (
        filter_latest_date(build_feature_rows(rates.read().drop("loaded_at")))
        if latest_features.isEmpty()
        else latest_features
    )


def _read_recent_partitions(
    table: KeyedTable, calendar: Calendar, num_dates: int
) -> DataFrame:
    """Read only the monthly partitions that contain the last ``num_dates`` dates."""
    recent_dates = Calendar(calendar.days[-num_dates:]).table(table.store.spark, "date")
    return table.read(
        {
            str(month)
            for (month,) in recent_dates.select(year_month_key("date")).collect()
        }
    )


def _bars_table(store: Store) -> KeyedTable:
    def deduplicate(raw_bars: DataFrame) -> DataFrame:
        return get_current_daily_bars(
            raw_bars.select("ticker", "bar_date", "close_price", "volume", "fetched_at")
        )

    return KeyedTable(store, "bars", year_month_key("bar_date"), deduplicate)


def _extend_calendar(
    store: Store, upsert_result: UpsertResult, date_col: str
) -> Calendar:
    """Add the batch's dates to the calendar and return it. It is saved in ``store.notes`` to avoid rescanning history."""
    calendars = store.notes.setdefault("calendars", {})
    calendar = Calendar(tuple(calendars.get(date_col, ()))) | Calendar.of(
        upsert_result.rows, date_col
    )
    calendars[date_col] = calendar.days
    return calendar
