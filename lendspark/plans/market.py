"""Jobs that maintain, validate and profile the market data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    size,
    trunc,
    unix_micros,
    when,
)

from lendspark.functions.dates import timestamp_literal, year_month_key, utc_date
from lendspark.functions.limits import Limits, share_cap
from lendspark.functions.numeric import finite_or_null
from lendspark.operators import market, quality
from lendspark.operators.allocation import has_usable_volume
from lendspark.operators.calendar import align_to_calendar
from lendspark.operators.liquidity import compute_latest_liquidity
from lendspark.operators.versions import (
    get_current_daily_bars,
    current_live_bars,
    merge_bar_versions,
    newest_file_rows,
)
from lendspark.plans.inputs import load_daily_market
from lendspark.publishing import quarantine
from lendspark.sources.csv_lines import CsvFiles
from lendspark.sources.keyed_table import KeyedTable
from lendspark.sources.market_csv import market_rows
from lendspark.sources.store import Store
from lendspark.sources.tables import read_table
from lendspark.workspace import materialize


def daily_bars_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the raw vendor bars into the ``bars`` table, in one batch per UTC quarter of ``fetched_at``.

    Each batch is one commit. A restart skips batches that were already applied and have not
    changed since. The upsert is idempotent and does not depend on batch order.
    """
    raw_bars = read_table(spark, data_dir, "daily_bars").withColumns(
        {
            "close_price": finite_or_null("close_price"),
            "first_fetched_at": col("fetched_at"),
        }
    )
    fetched_micros = unix_micros("fetched_at")
    quarter = trunc(utc_date("fetched_at"), "quarter").cast("string")
    batches = (
        raw_bars.groupBy(quarter)
        .agg(F.min(fetched_micros), F.max(fetched_micros), count("*"))
        .collect()
    )

    store = Store(spark, output_dir)
    bars_table = KeyedTable(
        store, "bars", year_month_key("bar_date"), merge_bar_versions
    )
    for batch_id, start_micros, end_micros, row_count in sorted(batches):
        if store.notes.get("applied_loads", {}).get(batch_id) != [
            start_micros,
            end_micros,
            row_count,
        ]:
            with store.transaction():
                bars_table.upsert(
                    raw_bars.filter(
                        col("fetched_at").between(
                            timestamp_literal(start_micros),
                            timestamp_literal(end_micros),
                        )
                    )
                )
                store.notes.setdefault("applied_loads", {})[batch_id] = [
                    start_micros,
                    end_micros,
                    row_count,
                ]
    with store.transaction():
        if not batches:
            bars_table.upsert(raw_bars)
        bars_table.compact()
    return bars_table.read()


def market_backfill_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the vendor bars to ``market``, then backfill missing bars and closes from the archived files.

    An archived bar is used only where the vendor has no close, and the latest file takes precedence.
    """
    vendor_bars = get_current_daily_bars(
        read_table(spark, data_dir, "daily_bars")
    ).select(
        "ticker",
        "bar_date",
        "close_price",
        col("volume").cast("double"),
        lit("kept").alias("action"),
        lit(None).cast("long").alias("file_id"),
    )
    archive_bars = market_rows(
        CsvFiles.from_archive(read_table(spark, data_dir, "market_files")),
        keep=["written_at"],
    )
    with Store(spark, output_dir).transaction() as store:
        stored_bars = store.write("market", vendor_bars)
        return store.write(
            "market",
            market.backfill(
                stored_bars, newest_file_rows(archive_bars.dropna(subset="close_price"))
            ),
        )


def bar_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the current daily bars into ``clean_bars`` and a ``quarantine`` table with one row per rule violation."""
    with Store(spark, output_dir).transaction() as store:
        validated_bars = materialize(
            quality.with_rule_violations(
                get_current_daily_bars(read_table(spark, data_dir, "daily_bars"))
            )
        )
        store.write(
            "clean_bars", validated_bars.filter(size("reasons") == 0).drop("reasons")
        )
        reason = explode("reasons").alias("reason")
        violations = validated_bars.select(
            "ticker", "bar_date", reason, "close_price", "volume", "fetched_at"
        )
        return quarantine(store, "quarantine", violations)


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every restatement of a daily close or volume, since each one changes past rates."""
    return quality.find_restatements(read_table(spark, data_dir, "daily_bars"))


def ticker_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tickers in order, with each one's date range and coverage of the market calendar."""
    return market.compute_ticker_coverage(*load_daily_market(spark, data_dir))


def calendar_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align every ticker to the market calendar, flagging missing bars and forward-filling the close."""
    return align_to_calendar(*load_daily_market(spark, data_dir)).drop("position")


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find halts, delistings and missing data: consecutive dates on which a ticker's rate uses a stale close."""
    return quality.find_price_gaps(*load_daily_market(spark, data_dir))


def liquidity_snapshot(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """Report each ticker's last close, 20-trading-day average volume and the resulting cap on lendable shares."""
    tickers = read_table(spark, data_dir, "daily_bars").select("ticker").distinct()
    liquidity_cap = when(
        has_usable_volume(),
        share_cap(limits.liquidity_fraction, col("avg_daily_volume")),
    )
    liquidity = tickers.join(
        compute_latest_liquidity(*load_daily_market(spark, data_dir)), "ticker", "left"
    )
    return liquidity.fillna({"volume_days": 0}).withColumn(
        "liquidity_cap", liquidity_cap
    )


def bar_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the daily bars into weekly and monthly bars."""
    return market.resample_daily(
        get_current_daily_bars(read_table(spark, data_dir, "daily_bars"))
    )


def intraday_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the irregular live feed into regular 5-minute and hourly bars."""
    return market.resample_live(
        current_live_bars(read_table(spark, data_dir, "intraday_bars"))
    )


def daily_intraday_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's last live close with the vendor's close, flagging closes missing from either feed."""
    live_bars = current_live_bars(read_table(spark, data_dir, "intraday_bars"))
    return quality.reconcile_closes(
        live_bars, get_current_daily_bars(read_table(spark, data_dir, "daily_bars"))
    )


def feed_activity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly live feed metrics: records received, active tickers, distinct bars and delivery latency."""
    return quality.compute_hourly_activity(read_table(spark, data_dir, "intraday_bars"))
