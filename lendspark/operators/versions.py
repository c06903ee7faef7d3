"""Deduplicate raw feed records to the latest version per key.

Feeds send duplicates and late corrections. Each deduplication is a single aggregation, so partial
aggregation removes duplicates before the shuffle and heavily repeated rows do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from lendspark.functions.numeric import finite_or_null


def deduplicate_latest(
    rows: DataFrame, keys: Sequence[str], *version_cols: str
) -> DataFrame:
    """Keep the row with the highest version per key, preserving its nulls. Tied rows must be exact duplicates."""
    value_cols = [name for name in rows.columns if name not in keys]
    if len(version_cols) > 1:
        latest = max_by(struct(*value_cols), struct(*version_cols)).alias("_newest")
        return rows.groupBy(*keys).agg(latest).select(*keys, "_newest.*")
    # Separate fixed-width buffers keep this a hash aggregation; a struct would force a sort.
    return rows.groupBy(*keys).agg(
        *(max_by(name, version_cols[0]).alias(name) for name in value_cols)
    )


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return rows.withColumns(
        {name: finite_or_null(name) for name, dtype in rows.dtypes if dtype == "double"}
    )


def get_current_daily_bars(deliveries: DataFrame) -> DataFrame:
    """Return the most recently fetched bar for each ticker and date."""
    return deduplicate_latest(
        nullify_non_finite(deliveries), ["ticker", "bar_date"], "fetched_at"
    )


def current_live_bars(deliveries: DataFrame) -> DataFrame:
    """Return the most recently fetched intraday bar for each ticker and timestamp."""
    return deduplicate_latest(
        nullify_non_finite(deliveries), ["ticker", "bar_ts"], "fetched_at"
    )


def latest_rate_loads(loads: DataFrame) -> DataFrame:
    """Return the most recently loaded rate for each ticker and date."""
    return deduplicate_latest(
        nullify_non_finite(loads), ["ticker", "rate_date"], "loaded_at"
    )


def get_current_rates(loads: DataFrame) -> DataFrame:
    """Return the latest rate for each ticker and date, without the load timestamp."""
    return latest_rate_loads(loads).drop("loaded_at")


def current_candidates(submissions: DataFrame) -> DataFrame:
    """Return the latest submission for each book and ticker."""
    return deduplicate_latest(
        nullify_non_finite(submissions), ["book_id", "ticker"], "submitted_at"
    )


def newest_file_rows(rows: DataFrame) -> DataFrame:
    """Keep the row from the newest file per ticker and date, breaking ties by highest file ID, then line number."""
    return deduplicate_latest(
        rows, ["ticker", "bar_date"], "written_at", "file_id", "line_no"
    )


def merge_bar_versions(versions: DataFrame) -> DataFrame:
    """Merge the versions of each daily bar, keeping the latest close and volume and the earliest first_fetched_at."""
    return versions.groupBy("ticker", "bar_date").agg(
        *(
            max_by(name, "fetched_at").alias(name)
            for name in ("close_price", "volume", "fetched_at")
        ),
        F.min("first_fetched_at").alias("first_fetched_at"),
    )
