"""Loaders for the cleaned inputs shared across jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, timestamp_seconds

from lendspark.operators.books import filter_accepted, validate_candidates
from lendspark.operators.calendar import Calendar, condense_history
from lendspark.operators.features import get_latest_features
from lendspark.operators.liquidity import VOLUME_WINDOW_DATES, with_latest_liquidity
from lendspark.operators.market import (
    select_requested_bars,
    resolve_requests,
    is_within_period,
)
from lendspark.operators.proxy_rates import BASELINE_DATES, compute_baseline_forecast
from lendspark.operators.skew import GroupSizes, prefilter_if_broadcastable
from lendspark.operators.versions import (
    current_candidates,
    get_current_daily_bars,
    get_current_rates,
    deduplicate_latest,
    nullify_non_finite,
)
from lendspark.sources.csv_lines import CsvFiles
from lendspark.sources.market_csv import (
    REQUEST_ID_COLUMN,
    market_rows,
    read_exported_files,
    validate_market_header,
)
from lendspark.sources.paths import InputPath
from lendspark.sources.rate_csv import read_rates_csv
from lendspark.sources.tables import SCHEMAS, read_parquet_with_schema, read_table
from lendspark.workspace import materialize

# Columns that may be missing from a bars table read by path, such as the loader's ``market`` output.
OPTIONAL_BAR_COLUMNS = ("open_price", "high_price", "low_price", "fetched_at")
# Key columns that the rate jobs use to distinguish series from different market files.
SOURCE_KEY_COLUMNS = (REQUEST_ID_COLUMN, "file_id")


def load_daily_market(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> tuple[DataFrame, Calendar]:
    """Load the current daily bars and their calendar.

    ``path`` overrides the table in ``data_dir`` with another table, the loader's ``market`` output, or wide CSV files.
    """
    if not path:
        raw_bars = read_table(spark, data_dir, "daily_bars")
    elif (input_path := InputPath.of(spark, path)).is_csv:
        validate_market_header(spark, input_path.path)
        csv_bars = market_rows(CsvFiles.from_folder(spark, input_path.path))
        bars = materialize(
            deduplicate_latest(csv_bars, ["ticker", "bar_date"], "file_id", "line_no")
        )
        return bars, Calendar.of(bars, "bar_date")
    else:
        stored_bars = read_parquet_with_schema(
            spark, input_path.path, SCHEMAS["daily_bars"], OPTIONAL_BAR_COLUMNS
        )
        raw_bars = _ensure_version_column(stored_bars, "fetched_at")
    return get_current_daily_bars(raw_bars), Calendar.of(raw_bars, "bar_date")


def load_requests_and_bars(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the fetch requests with defaults applied, and the current bars matching each request.

    The longest period is pushed down to the scan as a date literal, and unrequested tickers are
    filtered out before the first shuffle.
    """
    raw_bars = read_table(spark, data_dir, "daily_bars")
    last_date = Calendar.of(raw_bars, "bar_date").last_date()
    requests = resolve_requests(
        read_table(spark, data_dir, "fetch_requests"),
        read_table(spark, data_dir, "watchlist"),
    )
    max_period_months = requests.agg(F.max("period_months")).first()[0] or 0
    tickers = requests.select(explode("tickers").alias("ticker")).distinct()
    filtered_bars = prefilter_if_broadcastable(
        raw_bars.filter(is_within_period(last_date, max_period_months)), tickers
    )
    return requests, select_requested_bars(
        requests, get_current_daily_bars(filtered_bars), last_date
    )


def read_rate_loads(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Read every loaded version of the recorded rates.

    ``path`` overrides the table in ``data_dir`` with another table, the loader's ``rates`` output, or long CSV files.
    """
    if not path:
        return read_table(spark, data_dir, "rate_history")
    input_path = InputPath.of(spark, path)
    if input_path.is_csv:
        rates = read_rates_csv(
            spark, input_path.path, line_breaks_in_cells=input_path.is_spark_output
        )
    else:
        columns = spark.read.parquet(input_path.path).columns
        if source_keys := set(SOURCE_KEY_COLUMNS).intersection(columns):
            raise ValueError(
                f"{path} holds separate series for each {source_keys.pop()}"
            )
        date_col = (
            "bar_date"
            if "bar_date" in columns and "rate_date" not in columns
            else "rate_date"
        )
        rates = read_parquet_with_schema(
            spark,
            input_path.path,
            SCHEMAS["rate_history"].replace("rate_date", date_col),
            ["loaded_at"],
        )
    return _ensure_version_column(
        rates.withColumnRenamed("bar_date", "rate_date"), "loaded_at"
    )


def load_recorded_rates(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Load the current recorded rate for each ticker and date."""
    return get_current_rates(read_rate_loads(spark, data_dir, path))


def load_rates_by_request(spark: SparkSession, path: str) -> DataFrame:
    """Load rates that a rate job stored per request or market file. Any other input is assigned request ID 0."""
    input_path = InputPath.of(spark, path)
    for key_col in SOURCE_KEY_COLUMNS:
        if input_path.is_csv and input_path.is_split_by(key_col):
            rates = read_rates_csv(
                spark, input_path.path, line_breaks_in_cells=True, per=[key_col]
            )
        elif (
            not input_path.is_csv
            and key_col in spark.read.parquet(input_path.path).columns
        ):
            rates = read_parquet_with_schema(
                spark,
                input_path.path,
                f"{key_col} bigint, ticker string, bar_date date, borrow_rate double",
            )
        else:
            continue
        return nullify_non_finite(
            rates.withColumnsRenamed(
                {key_col: REQUEST_ID_COLUMN, "bar_date": "rate_date"}
            )
        )
    return load_recorded_rates(spark, "", path).withColumn(
        REQUEST_ID_COLUMN, lit(0).cast("long")
    )


def load_bars_by_request(spark: SparkSession, path: str) -> DataFrame:
    """Load bars that the fetch job stored per request. Any other input is assigned request ID 0."""
    if not InputPath.of(spark, path).is_split_by(REQUEST_ID_COLUMN):
        return load_daily_market(spark, "", path)[0].withColumn(
            REQUEST_ID_COLUMN, lit(0).cast("long")
        )
    validate_market_header(spark, path)
    return read_exported_files(spark, path)


def load_latest_feature_rows(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Build feature rows from the recorded rates for the latest date that has features."""
    raw_rates = read_rate_loads(spark, data_dir, path)
    return get_latest_features(
        get_current_rates(raw_rates), Calendar.of(raw_rates, "rate_date")
    )


def load_baseline_predictions(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Compute the model-free baseline forecast from daily bars, with each ticker's last close and average volume."""
    bars, calendar = load_daily_market(spark, data_dir, path)
    recent_bars = materialize(
        condense_history(
            bars,
            calendar,
            calendar.start_of_last(max(BASELINE_DATES, VOLUME_WINDOW_DATES)),
        )
    )
    return with_latest_liquidity(
        compute_baseline_forecast(bars, calendar, recent_bars), recent_bars, calendar
    )


def load_screened_candidates(
    spark: SparkSession, data_dir: str, *drop_cols: str
) -> tuple[DataFrame, GroupSizes]:
    """Return the current candidates, without ``drop_cols`` and validated against the books, and the book sizes."""
    raw_candidates = read_table(spark, data_dir, "book_candidates").drop(
        "last_close", *drop_cols
    )
    book_sizes = GroupSizes.measure(raw_candidates, ["book_id"])
    return (
        validate_candidates(
            current_candidates(raw_candidates),
            read_table(spark, data_dir, "books"),
            book_sizes,
        ),
        book_sizes,
    )


def load_valid_candidates(
    spark: SparkSession, data_dir: str, *drop_cols: str
) -> tuple[DataFrame, GroupSizes]:
    """Return the candidates that pass validation, joined to their book settings, and the book sizes."""
    screened_candidates, book_sizes = load_screened_candidates(
        spark, data_dir, *drop_cols
    )
    return filter_accepted(screened_candidates), book_sizes


def _ensure_version_column(df: DataFrame, version_col: str) -> DataFrame:
    """Add ``version_col`` as a constant timestamp if it is missing, treating the table as a single load."""
    return (
        df
        if version_col in df.columns
        else df.withColumn(version_col, timestamp_seconds(lit(0)))
    )
