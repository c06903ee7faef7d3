"""Jobs that import and export CSV files for vendors, archives and other desks.

When ``csv_dir`` is given, import jobs read from that directory and also write the mapping from
``file_id`` to path as ``files``. Otherwise they read from the archive table.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lendspark.functions.numeric import finite_or_null
from lendspark.functions.proxy import DeterministicNoise
from lendspark.operators.market import DAILY, INTERVAL_UNITS
from lendspark.operators.proxy_rates import compute_file_rates
from lendspark.plans.inputs import load_requests_and_bars
from lendspark.publishing import (
    publish_market_files,
    publish_request_rates,
    quarantine,
    report_reason_counts,
)
from lendspark.sources import market_csv, rate_csv
from lendspark.sources.csv_lines import CsvFiles, list_file_paths, unpack_archive
from lendspark.sources.store import Store
from lendspark.sources.tables import read_table
from lendspark.workspace import new_temp_dir, materialize


def market_data_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval: str = DAILY,
) -> DataFrame:
    """Write one wide-format market CSV per fetch request, covering its tickers and lookback period.

    Writes ``market_csv`` and returns the values read back from the files. Requests with no matching
    bars produce no file; tickers with no bars get empty columns. ``interval`` sets the row
    granularity: daily (``1d``), weekly (``1wk``) or monthly (``1mo``).
    """
    with Store(spark, output_dir).transaction() as store:
        export_dir = publish_market_files(
            store, *load_requests_and_bars(spark, data_dir), interval
        )
    return market_csv.read_exported_files(spark, export_dir).drop("line_no")


def interval_market_and_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    noise: DeterministicNoise = DeterministicNoise(),
) -> DataFrame:
    """Write weekly and monthly market files for each fetch request and derive proxy borrow rates from them.

    Writes ``market_csv_1wk``, ``rates_1wk``, ``rates_csv_1wk`` and their ``1mo`` equivalents in one transaction.
    """
    requests_df, bars_df = load_requests_and_bars(spark, data_dir)
    bars_df, interval_dfs = materialize(bars_df), []
    with Store(spark, output_dir).transaction() as store:
        for interval in INTERVAL_UNITS:
            export_dir = publish_market_files(
                store, requests_df, bars_df, interval, f"market_csv_{interval}"
            )
            rates_df = publish_request_rates(store, export_dir, noise, edition=interval)
            interval_dfs.append(
                rates_df.withColumns(
                    {"bar_interval": lit(interval), "period_start": col("bar_date")}
                )
            )
    return reduce(DataFrame.unionByName, interval_dfs).select(
        "request_id",
        "bar_interval",
        "ticker",
        "period_start",
        "close_price",
        "volume",
        "base_rate",
        "borrow_rate",
    )


def market_files_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Unpivot wide-format market CSVs, each with its own ticker columns, into the long-format ``market_rows`` table.

    Malformed files and lines are skipped; ``market_files_quarantine`` lists them.
    """
    with Store(spark, output_dir).transaction() as store:
        files = _load_csv_files(store, csv_dir) or _unpack_archive(
            spark, data_dir, "market_files"
        )
        return store.write("market_rows", market_csv.market_rows(files))


def market_files_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Write market files and lines that fail validation to ``quarantine``, with the failure reason."""
    with Store(spark, output_dir).transaction() as store:
        files = _load_csv_files(store, csv_dir) or CsvFiles.from_archive(
            read_table(spark, data_dir, "market_files")
        )
        return quarantine(
            store, "quarantine", market_csv.find_market_file_errors(files)
        )


def borrow_rates_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
    noise: DeterministicNoise = DeterministicNoise(),
) -> DataFrame:
    """Convert each wide-format market CSV to a sorted CSV of proxy borrow rates under ``rates_csv/file_id=<id>``.

    Files are processed independently. The combined rates are also written to ``rates``.
    """
    with Store(spark, output_dir).transaction() as store:
        files = _load_csv_files(store, csv_dir) or _unpack_archive(
            spark, data_dir, "market_files"
        )
        rates_df = store.write(
            "rates", compute_file_rates(market_csv.market_rows(files), noise)
        )
        store.write_files(
            "rates_csv",
            lambda path: rate_csv.write_rates_csv(rates_df, path, per=["file_id"]),
        )
    return rates_df


def rate_feeds_union(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Union other desks' rate CSVs with the rate history by column name, without merging or deduplicating rows.

    Writes the result to ``rates`` and reports counts of skipped files and lines by reason.
    """
    history_df = read_table(spark, data_dir, "rate_history").select(
        lit("history").alias("feed"),
        "ticker",
        "rate_date",
        finite_or_null("borrow_rate").alias("borrow_rate"),
    )
    with Store(spark, output_dir).transaction() as store:
        files = _load_csv_files(store, csv_dir) or _unpack_archive(
            spark, data_dir, "rate_files"
        )
        lines_df = materialize(rate_csv.parse_rate_lines(files))
        report_reason_counts(
            store, "skipped_files", rate_csv.find_rejected_rate_files(files)
        )
        report_reason_counts(store, "skipped_lines", lines_df.dropna(subset="reason"))
        valid_df = (
            lines_df.filter(col("reason").isNull())
            .select(lit("file").alias("feed"), "*")
            .drop("reason")
        )
        return store.write(
            "rates", valid_df.unionByName(history_df, allowMissingColumns=True)
        )


def _load_csv_files(store: Store, csv_dir: str | None) -> CsvFiles | None:
    if csv_dir is None:
        return None
    store.write("files", list_file_paths(store.spark, csv_dir))
    return CsvFiles.from_folder(store.spark, csv_dir)


def _unpack_archive(spark: SparkSession, data_dir: str, archive: str) -> CsvFiles:
    temp_dir = new_temp_dir(spark)
    unpack_archive(read_table(spark, data_dir, archive), temp_dir)
    return CsvFiles.from_folder(spark, temp_dir)
