"""Publish the outputs of batch and streaming jobs: rates, allocations, metrics and quarantined rows.

Call these functions inside a store transaction. Reports are logged and saved in the store's ``notes`` metadata.
"""

import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from lendspark.functions.limits import Limits
from lendspark.functions.proxy import DeterministicNoise
from lendspark.operators.allocation import allocate, has_usable_volume
from lendspark.operators.calendar import Calendar
from lendspark.operators.market import (
    DAILY,
    DEFAULT_PERIOD_MONTHS,
    resample_to_interval,
    is_within_period,
)
from lendspark.operators.proxy_rates import compute_daily_rates, compute_file_rates
from lendspark.sources.market_csv import (
    REQUEST_ID_COLUMN,
    format_market_lines,
    read_exported_files,
    write_market_files,
)
from lendspark.sources.rate_csv import (
    write_allocations_csv,
    write_and_verify_rates_csv,
    write_rates_csv,
)
from lendspark.sources.store import Store
from lendspark.workspace import materialize

log = logging.getLogger(__name__)


def publish_market_and_rates(
    store: Store,
    bars: DataFrame,
    calendar: Calendar,
    noise: DeterministicNoise,
    period_months: int = DEFAULT_PERIOD_MONTHS,
    interval: str = DAILY,
) -> DataFrame:
    """Write a trailing period of current bars to ``market``, and their proxy rates to ``rates`` and ``rates_csv``.

    The CSV is read back and verified before the commit.
    """
    period_bars = bars.filter(is_within_period(calendar.last_date(), period_months))
    market = store.write(
        "market",
        resample_to_interval(
            period_bars.select("ticker", "bar_date", "close_price", "volume"), interval
        ),
    )
    rates = store.write(
        "rates", compute_daily_rates(market, Calendar.of(market, "bar_date"), noise)
    )
    store.write_files("rates_csv", lambda path: write_and_verify_rates_csv(rates, path))
    return rates


def publish_market_files(
    store: Store,
    requests: DataFrame,
    bars: DataFrame,
    interval: str,
    name: str = "market_csv",
) -> str:
    """Write each request's bars to its own wide-format CSV file and return the output directory."""
    lines = format_market_lines(requests, resample_to_interval(bars, interval))
    return store.write_files(name, lambda path: write_market_files(lines, path))


def publish_request_rates(
    store: Store, market_dir: str, noise: DeterministicNoise, edition: str | None = None
) -> DataFrame:
    """Write the proxy rates for each request's market file to ``rates`` (with close and volume) and ``rates_csv``.

    If set, ``edition`` is added as a suffix to both names, so that one store can hold several sets of rates.
    """
    suffix = f"_{edition}" if edition else ""
    bars = read_exported_files(store.spark, market_dir).withColumnRenamed(
        REQUEST_ID_COLUMN, "file_id"
    )
    rates = compute_file_rates(
        bars.withColumn("cells", struct("close_price", "volume")),
        noise,
        ["cells"],
        edition,
    )
    columns = (
        col("file_id").alias(REQUEST_ID_COLUMN),
        "ticker",
        "bar_date",
        "row_no",
        "cells.*",
        "base_rate",
        "borrow_rate",
    )
    stored_rates = store.write(f"rates{suffix}", rates.select(*columns))
    store.write_files(
        f"rates_csv{suffix}",
        lambda path: write_rates_csv(stored_rates, path, per=[REQUEST_ID_COLUMN]),
    )
    return stored_rates


def publish_allocations(
    store: Store, predictions: DataFrame, limits: Limits, books: Sequence[str] = ()
) -> DataFrame:
    """Allocate one book, or one per group of the ``books`` columns, and write ``allocations`` and ``allocations_csv``.

    Tickers without a usable average volume have no liquidity cap, so they are quarantined in ``dropped_tickers``.
    """
    predictions = materialize(predictions)
    reason = when(col("avg_daily_volume").isNull(), "no_volume").otherwise(
        "negative_volume"
    )
    quarantine(
        store,
        "dropped_tickers",
        predictions.filter(~has_usable_volume()).withColumn("reason", reason),
    )
    ranked_allocations = allocate(
        predictions.filter(has_usable_volume()), books, limits, ranked=True
    )
    allocations = store.write("allocations", ranked_allocations)
    store.write_files(
        "allocations_csv", lambda path: write_allocations_csv(allocations, path, books)
    )
    return allocations


def quarantine(store: Store, name: str, rejected_df: DataFrame) -> DataFrame:
    """Write rejected rows to the store, report their count per ``reason`` and return the stored DataFrame."""
    stored_df = store.write(name, rejected_df)
    report_reason_counts(store, name, stored_df)
    return stored_df


def report_reason_counts(store: Store, report_name: str, df: DataFrame) -> None:
    """Report the row count per ``reason``, which must have low cardinality as the counts are collected."""
    report(store, report_name, dict(sorted(df.groupBy("reason").count().collect())))


def report(store: Store, report_name: str, metrics: Any) -> None:
    """Log a small set of JSON-serializable metrics and save them in the store's metadata under ``report_name``."""
    store.notes.setdefault("reports", {})[report_name] = metrics
    log.info("%s: %s", report_name, metrics)
