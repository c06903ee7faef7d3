"""Feature engineering, labels and train/test splits. Inputs are the current versions of the rates."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    unix_date,
    when,
)

from lendspark.functions.numeric import total
from lendspark.functions.rolling import rolling_stddev
from lendspark.functions.running import exclusive_running_sum
from lendspark.operators.calendar import Calendar
from lendspark.operators.series import Series
from lendspark.operators.skew import prefilter_if_broadcastable
from lendspark.operators.versions import deduplicate_latest
from lendspark.workspace import as_columns, materialize

# Feature columns in model input order, and their window sizes in rows.
FEATURES = ("rate_lag1", "rate_lag3", "rate_lag5", "rolling_vol", "momentum")
LAGS = (1, 3, 5)
FEATURE_WINDOW_ROWS = 10
MOMENTUM_ROWS = 5
TRAIN_PERCENT = 80
# A lookback of this many dates covers the last FEATURE_WINDOW_ROWS rates of nearly every ticker.
RECENT_DATES = 2 * FEATURE_WINDOW_ROWS


def rate_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date. Each ticker has at most one row per day."""
    return Window.partitionBy("ticker").orderBy("rate_date")


def with_features(rates: DataFrame) -> DataFrame:
    """Add the feature columns. Null rates are not skipped, so they propagate to the features that depend on them."""
    window = rate_date_window()
    return rates.withColumns(
        {
            **{
                f"rate_lag{lag}": F.lag("borrow_rate", lag).over(window) for lag in LAGS
            },
            "rolling_vol": rolling_stddev("borrow_rate", window, FEATURE_WINDOW_ROWS),
            "momentum": col("borrow_rate")
            - F.lag("borrow_rate", MOMENTUM_ROWS).over(window),
        }
    )


def build_feature_rows(rates: DataFrame) -> DataFrame:
    """Add the feature columns and drop rows with a missing value in any column."""
    return with_features(rates).dropna()


def filter_latest_date(df: DataFrame) -> DataFrame:
    """Return the rows on the overall latest ``rate_date``, excluding tickers with no row on that date."""
    latest_df = materialize(deduplicate_latest(df, ["ticker"], "rate_date"))
    return latest_df.filter(
        col("rate_date") == Calendar.of(latest_df, "rate_date").last_date()
    )


def get_latest_features(rates: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the feature rows for the latest date that has any.

    This is nearly always the calendar's last date, which only requires reading recent dates. Older rows
    are fetched only for tickers with too few recent rows.
    """
    is_recent = col("rate_date") >= calendar.date(calendar.start_of_last(RECENT_DATES))
    is_last_date = col("rate_date") == calendar.last_date()
    recent_df = materialize(rates.filter(is_recent))
    sparse_flags = recent_df.groupBy("ticker").agg(
        (bool_or(is_last_date) & (count("*") < FEATURE_WINDOW_ROWS)).alias("is_sparse")
    )
    older_df = prefilter_if_broadcastable(
        rates.filter(~is_recent), sparse_flags.filter("is_sparse").select("ticker")
    )
    snapshot = materialize(
        build_feature_rows(recent_df.unionByName(older_df)).filter(is_last_date)
    )
    return (
        filter_latest_date(build_feature_rows(rates))
        if snapshot.isEmpty()
        else snapshot
    )


def number_by_ticker_and_date(df: DataFrame) -> DataFrame:
    """Add a 1-based ``row_no``, using per-ticker offsets to avoid a global sort."""
    indexed_df = materialize(
        df.withColumn("place", row_number().over(rate_date_window()))
    )
    return _with_global_row_number(indexed_df, _offsets(indexed_df))


def split_by_position(
    features: DataFrame, train_percent: int = TRAIN_PERCENT, numbered: bool = False
) -> DataFrame:
    """Assign the first rows in ticker and date order to the training set. This holds out tickers, not dates.

    Rows are compared with the last training row, so only that row is looked up. ``numbered`` also adds ``row_no``.
    """
    # Without ``row_no``, the index only breaks ties within a date, so no window function is needed.
    row_index = (
        row_number().over(rate_date_window())
        if numbered
        else monotonically_increasing_id()
    )
    indexed_df = as_columns(features.withColumn("place", row_index))
    offsets = _offsets(indexed_df)
    train_count = offsets.agg(total("size")).first()[0] * train_percent // 100
    train_offsets = offsets.filter(col("offset") < train_count)
    cutoff_ticker, cutoff_count = train_offsets.agg(
        F.max("ticker"), train_count - F.max("offset")
    ).first()
    is_train = (
        lit(False)
        if cutoff_ticker is None
        else (col("ticker") < cutoff_ticker)
        | _is_in_first_n(indexed_df, cutoff_ticker, cutoff_count)
    )
    split_df = indexed_df.withColumn("split", when(is_train, "train").otherwise("test"))
    return (
        _with_global_row_number(split_df, offsets)
        if numbered
        else split_df.drop("place")
    )


def build_next_day_rows(rates: DataFrame) -> DataFrame:
    """Return feature rows labelled with the ticker's next date and rate."""
    window = rate_date_window()
    label_cols = {
        "next_date": lead("rate_date").over(window),
        "next_rate": lead("borrow_rate").over(window),
    }
    return with_features(rates).withColumns(label_cols).dropna()


def split_by_date(df: DataFrame, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Hold out the last dates for testing. Earlier rows labelled in the test period are marked ``gap`` to avoid leakage."""
    df = as_columns(df)
    calendar = Calendar.of(df, "rate_date")
    cutoff = calendar.date(len(calendar) * train_percent // 100 + 1)
    split = (
        when(col("rate_date") >= cutoff, "test")
        .when(col("next_date") < cutoff, "train")
        .otherwise("gap")
    )
    return df.withColumn("split", split)


def part(df: DataFrame, split: str) -> DataFrame:
    """Return the rows assigned to the given split."""
    return df.filter(col("split") == split)


def _offsets(df: DataFrame) -> DataFrame:
    """Return each ticker's row count (``size``) and the number of preceding rows (``offset``)."""
    sizes = Series.of(
        df.groupBy("ticker").agg(count("*").alias("size")), [], ["ticker"]
    )
    return sizes.running(offset=exclusive_running_sum("size")).rows


def _is_in_first_n(indexed_df: DataFrame, ticker: str, n: int) -> Column:
    """Return whether a row is among the first ``n`` rows of ``ticker``, ordered by date and then ``place``."""
    is_ticker = col("ticker") == ticker
    sort_key = array(unix_date("rate_date"), "place").cast("array<bigint>")
    (cutoff_key,) = (
        indexed_df.filter(is_ticker)
        .select(sort_key.alias("order"))
        .orderBy("order")
        .offset(n - 1)
        .first()
    )
    return is_ticker & (sort_key <= lit(cutoff_key).cast("array<bigint>"))


def _with_global_row_number(indexed_df: DataFrame, offsets: DataFrame) -> DataFrame:
    joined_df = indexed_df.join(offsets, "ticker")
    return joined_df.withColumn("row_no", col("offset") + col("place")).drop(
        "place", "size", "offset"
    )
