"""Jobs that derive proxy borrow rates from prices, and compare them with the recorded rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, unix_micros

from lendspark.functions.dates import SECONDS_PER_DAY, timestamp_literal, year_month_key
from lendspark.functions.proxy import DeterministicNoise
from lendspark.operators import proxy_rates, rate_analysis
from lendspark.operators.calendar import Calendar
from lendspark.operators.market import DAILY, DEFAULT_PERIOD_MONTHS
from lendspark.operators.point_in_time import compute_point_in_time_rates
from lendspark.operators.versions import get_current_daily_bars, get_current_rates
from lendspark.plans.inputs import (
    load_daily_market,
    read_rate_loads,
    load_recorded_rates,
)
from lendspark.publishing import publish_market_and_rates
from lendspark.sources.keyed_table import DerivedTable
from lendspark.sources.store import Store
from lendspark.sources.tables import read_table

MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def load_market_and_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    market_path: str | None = None,
    period_months: int = DEFAULT_PERIOD_MONTHS,
    interval: str = DAILY,
    noise: DeterministicNoise = DeterministicNoise(),
) -> DataFrame:
    """Write the last year's closes and volumes to ``market``, and their proxy rates to ``rates`` and ``rates_csv``.

    With an ``interval`` of ``1wk`` or ``1mo``, the bars and the rate's rolling windows use weeks or months.
    """
    bars, calendar = load_daily_market(spark, data_dir, market_path)
    with Store(spark, output_dir).transaction() as store:
        return publish_market_and_rates(
            store, bars, calendar, noise, period_months, interval
        )


def borrow_rates_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the ``rates`` table from the bars fetched since the last nightly run.

    An empty store is first bootstrapped from everything fetched before the latest UTC fetch date.
    Returns the updated rates alongside their values before the last update. If there is no new
    data, the result is unchanged.
    """
    raw_bars = read_table(spark, data_dir, "daily_bars")
    max_fetched_micros, row_count = raw_bars.agg(
        coalesce(F.max(unix_micros("fetched_at")), lit(0)), count("*")
    ).first()
    store = Store(spark, output_dir)
    rates_table = DerivedTable(
        store, "rates", year_month_key("bar_date"), ["ticker", "bar_date"]
    )
    if "rates" not in store:
        _update_rates(
            rates_table,
            raw_bars,
            through=max_fetched_micros - max_fetched_micros % MICROS_PER_DAY - 1,
        )
    if (
        store.notes["deliveries"] != row_count
        or store.notes["fetched_through"] < max_fetched_micros
    ):
        _update_rates(rates_table, raw_bars, through=max_fetched_micros)
    return rates_table.beside_previous("base_rate", "previous_rate")


def price_indicators(
    spark: SparkSession, data_dir: str, *, fill: bool = True
) -> DataFrame:
    """Compute the daily return, 5-trading-day momentum and 10-trading-day volatility per ticker and date."""
    return proxy_rates.compute_daily_indicators(
        *load_daily_market(spark, data_dir), fill
    ).select(
        "ticker",
        "bar_date",
        col("bar_return").alias("daily_return"),
        "price_momentum",
        "return_volatility",
    )


def intraday_borrow_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    noise: DeterministicNoise = DeterministicNoise(),
) -> DataFrame:
    """Derive a proxy rate for every live bar. Windows cover each ticker's own bars and do not reset between days."""
    return proxy_rates.compute_live_rates(
        read_table(spark, data_dir, "intraday_bars"), noise
    )


def point_in_time_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each date's proxy rate as of that night's run, so backtests avoid look-ahead bias from later corrections."""
    raw_bars = read_table(spark, data_dir, "daily_bars")
    return compute_point_in_time_rates(raw_bars, Calendar.of(raw_bars, "bar_date"))


def proxy_rate_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the noise-free proxy tracks each ticker's recorded rate."""
    return rate_analysis.compute_proxy_tracking(
        _join_proxy_and_recorded_rates(spark, data_dir)
    )


def proxy_weight_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the proxy's volatility and momentum weights and its noise level from the recorded rates."""
    return rate_analysis.fit_proxy_weights(
        _join_proxy_and_recorded_rates(spark, data_dir)
    )


def top_rates_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten tickers with the highest borrow rates on each date, with their ranks on the previous date."""
    raw_rates = read_rate_loads(spark, data_dir)
    return rate_analysis.rank_daily_top_tickers(
        get_current_rates(raw_rates), Calendar.of(raw_rates, "rate_date")
    )


def rate_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the daily distribution of recorded rates, to identify high rates and monitor drift."""
    return rate_analysis.compute_daily_distribution(
        load_recorded_rates(spark, data_dir)
    )


def _join_proxy_and_recorded_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    indicators = proxy_rates.compute_daily_indicators(
        *load_daily_market(spark, data_dir)
    )
    return rate_analysis.join_indicators(
        load_recorded_rates(spark, data_dir), indicators
    )


def _update_rates(
    rates_table: DerivedTable, deliveries: DataFrame, through: int
) -> None:
    """Update the stored rates from the raw bars in ``deliveries`` fetched up to ``through`` (epoch microseconds).

    Rows fetched after the previous watermark are new. If the row count up to that watermark has changed,
    there are late-arriving rows that cannot be identified, so all rates are recomputed.
    """
    bars_as_of = deliveries.filter(col("fetched_at") <= timestamp_literal(through))
    calendar = Calendar.of(bars_as_of, "bar_date")
    with rates_table.store.transaction() as store:
        is_applied = col("fetched_at") <= timestamp_literal(
            store.notes.get("fetched_through", through)
        )
        applied_count, row_count = bars_as_of.agg(
            count_if(is_applied), count("*")
        ).first()
        if applied_count == store.notes.get("deliveries"):
            first_changes = proxy_rates.find_first_changes(
                bars_as_of,
                is_applied,
                Calendar(tuple(store.notes["calendar"])),
                calendar,
            )
            updated_rates = proxy_rates.recompute_affected_rates(
                get_current_daily_bars(bars_as_of), calendar, first_changes
            )
        else:
            updated_rates = proxy_rates.compute_daily_indicators(
                get_current_daily_bars(bars_as_of), calendar
            )
        rates_table.upsert(updated_rates.select("ticker", "bar_date", "base_rate"))
        store.notes.update(
            fetched_through=through, deliveries=row_count, calendar=calendar.days
        )
