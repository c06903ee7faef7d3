"""Average daily volume, computed over a window of market dates rather than a ticker's own bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, row_number, when

from lendspark.operators.calendar import Calendar, calendar_window
from lendspark.operators.skew import GroupSizes
from lendspark.workspace import materialize

VOLUME_WINDOW_DATES = 20


def compute_latest_liquidity(bars: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the close on the last market date and the average daily volume for each ticker with a recent bar.

    Only the last ``VOLUME_WINDOW_DATES`` dates are read. ``last_close`` is not forward-filled from older closes.
    """
    return (
        filter_last_dates(bars, calendar, VOLUME_WINDOW_DATES)
        .groupBy("ticker")
        .agg(
            F.max(
                when(col("bar_date") == calendar.last_date(), col("close_price"))
            ).alias("last_close"),
            count("volume").cast("int").alias("volume_days"),
            avg("volume").alias("avg_daily_volume"),
        )
    )


def compute_volumes_by_market(bars: DataFrame, market_col: str) -> DataFrame:
    """Compute ``avg_daily_volume`` per ``market_col`` and ticker, using each market's own trading dates."""
    volumes = materialize(bars.select(market_col, "ticker", "bar_date", "volume"))
    recency_rank = row_number().over(
        Window.partitionBy(market_col).orderBy(desc("bar_date"))
    )
    ranked_dates = (
        volumes.select(market_col, "bar_date")
        .distinct()
        .withColumn("age", recency_rank)
    )
    recent_dates = ranked_dates.filter(col("age") <= VOLUME_WINDOW_DATES)
    recent_volumes = GroupSizes.measure(volumes, [market_col, "bar_date"]).lookup(
        volumes, recent_dates, "left_semi"
    )
    return recent_volumes.groupBy(market_col, "ticker").agg(
        avg("volume").alias("avg_daily_volume")
    )


def filter_last_dates(bars: DataFrame, calendar: Calendar, num_dates: int) -> DataFrame:
    """Return the bars on the calendar's last ``num_dates`` dates."""
    return bars.filter(
        col("bar_date") >= calendar.date(calendar.start_of_last(num_dates))
    )


def with_latest_liquidity(
    tickers: DataFrame, bars: DataFrame, calendar: Calendar
) -> DataFrame:
    """Add ``last_close`` and ``avg_daily_volume`` to a table with one row per ticker; null where missing."""
    return tickers.join(
        compute_latest_liquidity(bars, calendar).drop("volume_days"), "ticker", "left"
    )


def with_trailing_volume(
    df: DataFrame, bars: DataFrame, calendar: Calendar, through: Column
) -> DataFrame:
    """Add ``avg_daily_volume`` as of the date ``through`` to rows that are unique by ticker and date.

    The rows are unioned with the bars so that a single window function replaces a range join.
    """
    query_df = df.withColumns(
        {"position": calendar.position(through), "is_asked": lit(True)}
    )
    volumes = bars.select(
        "ticker", calendar.position("bar_date").alias("position"), "volume"
    )
    trailing_window = calendar_window().rangeBetween(1 - VOLUME_WINDOW_DATES, 0)
    return (
        query_df.unionByName(volumes, allowMissingColumns=True)
        .withColumn("avg_daily_volume", avg("volume").over(trailing_window))
        .filter("is_asked")
        .select(*df.columns, "avg_daily_volume")
    )
