"""The shared market calendar and operators that align ticker data to it."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    date_from_unix_date,
    explode,
    get,
    greatest,
    lead,
    lit,
    row_number,
    unix_date,
    when,
)

from lendspark.functions.numeric import int_array_literal, last_known, inclusive_range
from lendspark.functions.rolling import forward_fill
from lendspark.operators.skew import prefilter_if_broadcastable
from lendspark.workspace import spread

DAYS_PER_WORD = 32


@dataclass(frozen=True)
class Calendar:
    """The distinct dates of a table, stored as ascending days since the Unix epoch. Positions are 1-based.

    There is at most one entry per day, regardless of the number of tickers and deliveries. The
    calendar is therefore small enough to inline as literals, so a filter such as "the last 20 dates" is
    pushed down to the file scan and position lookups need no join. It also bounds the length of a
    ticker's daily series, so daily data can use plain windows partitioned by ticker.
    """

    days: tuple[int, ...] = ()

    @classmethod
    def of(cls, df: DataFrame, date: Column | str) -> Calendar:
        """Build a calendar from the distinct non-null values of a date column."""
        days = df.select(unix_date(date)).dropna().distinct().collect()
        return cls(tuple(sorted(day for (day,) in days)))

    def __len__(self) -> int:
        return len(self.days)

    def __or__(self, other: Calendar) -> Calendar:
        return Calendar(tuple(sorted({*self.days, *other.days})))

    def date(self, position: Column | int) -> Column:
        """Return the date at ``position``, or null if it is out of range."""
        if isinstance(position, int):
            day = lit(
                self.days[position - 1] if 1 <= position <= len(self) else None
            ).cast("int")
        else:
            day = get(int_array_literal(self.days, "int"), position - 1)
        return date_from_unix_date(day)

    def last_date(self) -> Column:
        """Return the latest date."""
        return self.date(len(self))

    def start_of_last(self, num_dates: int) -> int:
        """Return the start position of the last ``num_dates`` dates, or 1 if the calendar is shorter."""
        return max(1, len(self) - num_dates + 1)

    def position(self, date: Column | str) -> Column:
        """Count the calendar dates on or before ``date``. For a market date, this is its position.

        This is a rank query on a bitmap of days: the number of dates in all preceding words
        plus the number of bits set in the day's word, up to and including that day.
        """
        origin = self.days[0] - 1 if self.days else 0
        span = self.days[-1] - origin if self.days else 0
        words = [0] * (span // DAYS_PER_WORD + 1)
        for day in self.days:
            word_index, bit = divmod(day - origin, DAYS_PER_WORD)
            words[word_index] |= 1 << bit
        prefix_counts = accumulate((word.bit_count() for word in words), initial=0)

        elapsed_days = unix_date(date) - origin
        offset = (
            when(elapsed_days < 0, 0)
            .when(elapsed_days > span, span)
            .otherwise(elapsed_days)
        )
        word_index = (offset / DAYS_PER_WORD).cast("int")
        bit_mask = (
            call_function("shiftleft", lit(2).cast("long"), offset % DAYS_PER_WORD) - 1
        )
        count_in_word = bit_count(
            get(int_array_literal(words, "long"), word_index).bitwiseAND(bit_mask)
        )
        return get(int_array_literal(prefix_counts, "int"), word_index) + count_in_word

    def includes(self, date_col: str) -> Column:
        """Return whether a date is in the calendar. The range predicate is pushed down to the file scan."""
        return col(date_col).between(self.date(1), self.last_date()) & (
            self.date(self.position(date_col)) == col(date_col)
        )

    def table(self, spark: SparkSession, col_name: str) -> DataFrame:
        """Return the dates as a single-column DataFrame."""
        return spark.range(1, len(self) + 1, numPartitions=1).select(
            self.date(col("id").cast("int")).alias(col_name)
        )


def calendar_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by calendar ``position``."""
    return Window.partitionBy("ticker").orderBy("position")


def align_to_calendar(bars: DataFrame, calendar: Calendar) -> DataFrame:
    """Return one row per ticker and calendar date, with the close forward-filled.

    Each current bar is exploded over the dates up to the ticker's next bar, and the first bar also
    back to the start of the calendar, so the grid is generated within the ticker's partition.
    """
    indexed_bars = spread(bars, "ticker").withColumns(
        {"position": calendar.position("bar_date"), "start": lit(1)}
    )
    last_close_position = forward_fill(
        when(col("close_price").isNotNull(), col("position")), calendar_window()
    )
    has_bar = col("position") == col("bar_position")
    return _expand_to_calendar(
        indexed_bars.withColumn("priced_at", last_close_position), calendar
    ).select(
        "ticker",
        "bar_date",
        "position",
        has_bar.alias("has_bar"),
        when(has_bar, col("close_price")).alias("close_price"),
        when(has_bar, col("volume")).alias("volume"),
        "filled_close",
        when(col("filled_close").isNotNull(), col("position") - col("priced_at")).alias(
            "stale_rows"
        ),
    )


def forward_fill_closes(
    bars: DataFrame, calendar: Calendar, start: Column | int | None = None
) -> DataFrame:
    """Forward-fill each ticker's ``close_price`` over all calendar dates, optionally from position ``start``.

    ``start`` may vary by ticker. Earlier bars are aggregated to the last known close, which seeds the fill.
    """
    indexed_bars = bars.select(
        "ticker",
        calendar.position("bar_date").alias("position"),
        lit(1 if start is None else start).alias("start"),
        "close_price",
    )
    if start is not None:
        indexed_bars = (
            indexed_bars.withColumnRenamed("position", "own_position")
            .groupBy(
                "ticker", "start", greatest("own_position", "start").alias("position")
            )
            .agg(last_known("close_price", "own_position").alias("close_price"))
        )
    expanded_bars = _expand_to_calendar(spread(indexed_bars, "ticker"), calendar)
    return expanded_bars.select(
        "ticker", "bar_date", "position", col("filled_close").alias("close_price")
    )


def condense_history(bars: DataFrame, calendar: Calendar, start: int) -> DataFrame:
    """Keep bars from position ``start`` on, and collapse each ticker's older bars into their last close at ``start - 1``."""
    is_recent = col("own_date") >= calendar.date(start)
    return (
        bars.withColumnRenamed("bar_date", "own_date")
        .groupBy(
            "ticker", greatest("own_date", calendar.date(start - 1)).alias("bar_date")
        )
        .agg(
            last_known("close_price", "own_date").alias("close_price"),
            F.max(when(is_recent, col("volume"))).alias("volume"),
        )
    )


def prune_history(
    bars: DataFrame, calendar: Calendar, start: int, keep_whole: DataFrame | None = None
) -> DataFrame:
    """Reduce shuffle size by pruning bars that cannot affect a forward-filled close from position ``start`` on.

    Older bars can be pruned for tickers that have a close at ``start`` and are not listed in ``keep_whole``.
    """
    closes = bars.select("ticker", "bar_date", "close_price")
    is_recent = col("bar_date") >= calendar.date(start)
    closes_at_start = closes.filter(col("bar_date") == calendar.date(start)).dropna()
    lookback_tickers = (
        closes.select("ticker").distinct().join(closes_at_start, "ticker", "left_anti")
    )
    if keep_whole is not None:
        lookback_tickers = lookback_tickers.union(keep_whole.select("ticker"))
    return closes.filter(is_recent).unionByName(
        prefilter_if_broadcastable(closes.filter(~is_recent), lookback_tickers)
    )


def _expand_to_calendar(indexed_bars: DataFrame, calendar: Calendar) -> DataFrame:
    window = calendar_window()
    first_position = when(row_number().over(window) == 1, col("start")).otherwise(
        col("position")
    )
    last_position = lead("position", 1, len(calendar) + 1).over(window) - 1
    return (
        indexed_bars.withColumns(
            {
                "first": first_position,
                "last": last_position,
                "filled_close": forward_fill("close_price", window),
            }
        )
        .withColumnRenamed("position", "bar_position")
        .withColumn("position", explode(inclusive_range(col("first"), col("last"))))
        .withColumns(
            {
                "bar_date": calendar.date(col("position")),
                "filled_close": when(
                    col("position") >= col("bar_position"), col("filled_close")
                ),
            }
        )
    )
