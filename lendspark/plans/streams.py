"""Streaming jobs. Each monitors its input tables for new files and incrementally updates the store at ``output_dir``.

By default a job processes all available data, stops and returns the stored result. Rerunning with the
same ``output_dir`` resumes from its checkpoint. With ``Schedule(follow=True)`` it runs until stopped.
Results do not depend on arrival order, batch boundaries, replays or restarts.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendspark.functions.limits import Limits
from lendspark.operators.books import filter_accepted
from lendspark.operators.model import TreeSettings
from lendspark.plans.desk import ALLOCATION_COLUMNS
from lendspark.plans.training import ModelSpec
from lendspark.sources.csv_lines import stream_as_archive
from lendspark.sources.tables import read_table, stream_table
from lendspark.streaming import (
    allocations,
    features,
    live_feed,
    market_files,
    trade_risk,
)
from lendspark.streaming.runner import Schedule, run_stream


def stream_allocations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    settings: TreeSettings = TreeSettings(),
    limits: Limits = Limits(),
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Update the saved model's predictions and the allocations as rates and bars arrive.

    If ``model_dir`` is not set, the model is saved under ``output_dir`` so that a restart reuses the same model.
    """
    model = ModelSpec(
        spark, data_dir, model_dir or (output_dir and f"{output_dir}/model"), settings
    ).load()
    batch_handler = partial(
        allocations.refresh_model_allocations, model=model, limits=limits
    )
    rates = stream_table(spark, data_dir, "rate_history", schedule.files_per_batch)
    bars = stream_table(spark, data_dir, "daily_bars", schedule.files_per_batch)
    # Union the two feeds so they are processed in the same micro-batch and committed together.
    store = run_stream(
        rates.unionByName(bars, allowMissingColumns=True),
        output_dir,
        batch_handler,
        schedule,
    )
    return store.read("allocations").select(
        "ticker",
        "rate_date",
        "predicted_rate",
        "last_close",
        "avg_daily_volume",
        "allocation_shares",
    )


def stream_baseline_allocations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limits: Limits = Limits(),
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Update the baseline allocations as daily bars arrive. Late and corrected bars apply at the next refresh."""
    batch_handler = partial(allocations.refresh_baseline_allocations, limits=limits)
    stream_df = stream_table(spark, data_dir, "daily_bars", schedule.files_per_batch)
    store = run_stream(stream_df, output_dir, batch_handler, schedule)
    return store.read("allocations").select(*ALLOCATION_COLUMNS)


def stream_book_allocations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Reallocate books as traders submit and revise candidates. An invalid revision removes the earlier row."""
    batch_handler = partial(
        allocations.reallocate_books, settings=read_table(spark, data_dir, "books")
    )
    stream_df = stream_table(
        spark, data_dir, "book_candidates", schedule.files_per_batch
    )
    store = run_stream(stream_df, output_dir, batch_handler, schedule)
    return filter_accepted(allocations.book_allocations_table(store).read())


def stream_daily_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Aggregate the live feed into running daily bars, deduplicating repeated bars and applying corrections."""
    stream_df = stream_table(spark, data_dir, "intraday_bars", schedule.files_per_batch)
    store = run_stream(stream_df, output_dir, live_feed.update_day_bars, schedule)
    return live_feed.day_bars_table(store).read()


def stream_live_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Update each ticker's latest proxy borrow rate from the live feed."""
    stream_df = stream_table(spark, data_dir, "intraday_bars", schedule.files_per_batch)
    store = run_stream(stream_df, output_dir, live_feed.update_live_rates, schedule)
    return store.read("rates").drop("anchor_ts")


def stream_rate_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Incrementally update the feature table, recomputing subsequent rows when a rate arrives late or is corrected."""
    stream_df = stream_table(spark, data_dir, "rate_history", schedule.files_per_batch)
    store = run_stream(stream_df, output_dir, features.update_features, schedule)
    return features.read_stored_features(store)


def stream_market_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Upsert incoming wide-format market files into one long-format table, keeping the newest file's values.

    Files are read from ``csv_dir`` if it is set, otherwise from the ``market_files`` archive table.
    """
    if csv_dir:
        stream_df = stream_as_archive(spark, csv_dir, schedule.files_per_batch)
    else:
        stream_df = stream_table(
            spark, data_dir, "market_files", schedule.files_per_batch
        )
    store = run_stream(stream_df, output_dir, market_files.merge_market_files, schedule)
    return (
        market_files.market_table(store)
        .read()
        .select("ticker", "bar_date", "close_price", "volume", "file_id")
    )


def stream_trade_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Size trade plans as they arrive and update each account's daily money at risk."""
    stream_df = stream_table(spark, data_dir, "trade_plans", schedule.files_per_batch)
    store = run_stream(stream_df, output_dir, trade_risk.log_trades, schedule)
    return trade_risk.risk_table(store).read()
