"""Point-in-time proxy rates, as each nightly run would have computed them before later corrections.

Replaying every run would scan the history once per date. Instead, each version of a bar is exploded
to only the nights on which it was current *and* could affect the rate, which is typically about
eleven.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    desc,
    explode,
    greatest,
    least,
    lit,
    when,
)

from lendspark.functions.dates import utc_date
from lendspark.functions.numeric import finite_or_null, last_known, inclusive_range
from lendspark.functions.rolling import before_row
from lendspark.operators.calendar import Calendar
from lendspark.operators.proxy_rates import RATE_LOOKBACK, with_indicators_from
from lendspark.operators.versions import deduplicate_latest
from lendspark.workspace import spread


def compute_point_in_time_rates(deliveries: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute each ticker's base rate on each date, using only deliveries fetched by the end of that UTC day."""
    position = col("position")
    night = col("night")
    lagged_closes = [
        last_known("close_price", when(position <= night - lag, position)).alias(
            f"close_{lag}"
        )
        for lag in range(RATE_LOOKBACK + 1)
    ]
    visible_versions = _explode_versions_by_night(
        spread(_get_nightly_versions(deliveries, calendar), "ticker"), len(calendar)
    )
    closes = visible_versions.groupBy("ticker", "night").agg(*lagged_closes)
    rates = with_indicators_from(
        closes, [col(f"close_{lag}") for lag in range(RATE_LOOKBACK + 1)]
    )
    return rates.select("ticker", calendar.date(night).alias("bar_date"), "base_rate")


def _get_nightly_versions(deliveries: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the latest delivery per bar and ``known_at``, the first night on which the delivery was available."""
    position = calendar.position("bar_date")
    first_night = calendar.position(date_sub(utc_date("fetched_at"), 1)) + 1
    versions = deliveries.select(
        "ticker",
        position.alias("position"),
        greatest(position, first_night).alias("known_at"),
        finite_or_null("close_price").alias("close_price"),
        "fetched_at",
    )
    return deduplicate_latest(
        versions.filter(col("known_at") <= len(calendar)),
        ["ticker", "position", "known_at"],
        "fetched_at",
    )


def _explode_versions_by_night(versions: DataFrame, num_nights: int) -> DataFrame:
    """Emit a row per version and ``night`` until the version is replaced or a later bar supersedes it in the forward fill.

    A later bar supersedes it permanently once that bar's final version has a close, is available, and is old
    enough to fill the whole lookback window.
    """
    newest_first = Window.partitionBy("ticker").orderBy(
        desc("position"), desc("known_at")
    )
    is_same_bar = F.lag("position").over(newest_first) == col("position")
    supersedes_at = when(
        col("replaced_at").isNull() & col("close_price").isNotNull(),
        greatest("known_at", col("position") + RATE_LOOKBACK),
    )
    expires_at = F.min(supersedes_at).over(before_row(newest_first))
    return (
        versions.withColumn(
            "replaced_at", when(is_same_bar, F.lag("known_at").over(newest_first))
        )
        .withColumn(
            "last_night", least("replaced_at", expires_at, lit(num_nights + 1)) - 1
        )
        .withColumn(
            "night", explode(inclusive_range(col("known_at"), col("last_night")))
        )
    )
