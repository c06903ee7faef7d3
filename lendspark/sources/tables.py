"""Input table schemas and readers. Each table is a Parquet file or directory named ``<table>.parquet``."""

import re
from collections.abc import Collection, Hashable, Mapping
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from lendspark.sources.filesystem import FileSystem

SCHEMAS = {
    "daily_bars": (
        "ticker string, bar_date date, open_price double, high_price double, low_price double, "
        "close_price double, volume bigint, fetched_at timestamp"
    ),
    "intraday_bars": "ticker string, bar_ts timestamp, close_price double, volume bigint, fetched_at timestamp",
    "rate_history": "ticker string, rate_date date, borrow_rate double, loaded_at timestamp",
    "market_files": "file_id bigint, written_at timestamp, csv_text string",
    "rate_files": "file_id bigint, written_at timestamp, csv_text string",
    "fetch_requests": "request_id bigint, tickers array<string>, period_months int",
    "watchlist": "ticker string",
    "books": "book_id bigint, total_inventory bigint, cap_fraction double, liquidity_fraction double",
    "book_candidates": (
        "book_id bigint, ticker string, predicted_rate double, last_close double, "
        "avg_daily_volume double, submitted_at timestamp"
    ),
    "accounts": "account_id bigint, capital double, horizon_years int",
    "trade_plans": (
        "trade_id bigint, account_id bigint, ticker string, planned_at timestamp, capital double, "
        "risk_pct double, entry_price double, stop_price double, target_price double, shares bigint, "
        "commission double, slippage_pct double"
    ),
    "scenario_returns": "account_id bigint, scenario string, step_no int, period_return double",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` using its declared schema."""
    return read_parquet_with_schema(
        spark, get_table_path(data_dir, name), SCHEMAS[name]
    )


def read_parquet_with_schema(
    spark: SparkSession, path: str, schema: str, optional: Collection[str] = ()
) -> DataFrame:
    """Read Parquet with an explicit schema. Missing columns raise an error, or are omitted if ``optional``.

    By default Spark fills missing columns with nulls, so a job would silently have nothing to process.
    The ``volume`` column may be stored as a double, as it is in data imported from CSV.
    """
    column_types = dict(map(str.split, schema.split(", ")))
    fs = FileSystem(spark, path)
    first_file = fs.first_data_file(path)
    stored_types = (
        _read_stored_schema(spark, path, fs.version(first_file))
        if first_file
        else column_types
    )
    if missing := [
        name
        for name in column_types
        if name not in stored_types and name not in optional
    ]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    if "volume" in column_types and stored_types.get("volume") == "double":
        column_types["volume"] = "double"
    return spark.read.schema(
        ", ".join(
            f"{name} {column_types[name]}"
            for name in column_types
            if name in stored_types
        )
    ).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream that picks up each new file."""
    path = get_table_path(data_dir, name)
    if FileSystem(spark, path).is_file(path):
        # The file stream source only accepts directories and globs, so match the single file with a glob.
        path = re.sub(r"(.)$", r"[\1]", path)
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(path)
    )


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that accepts files of any age. By default Spark skips files a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


@lru_cache(maxsize=256)
def _read_stored_schema(
    spark: SparkSession, path: str, _version: Hashable
) -> Mapping[str, str]:
    """Return the stored column types. Cached per table version because schema inference triggers a Spark job."""
    return {name.lower(): dtype for name, dtype in spark.read.parquet(path).dtypes}
