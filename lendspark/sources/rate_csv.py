"""Read and write long-format rate CSV files and the allocation CSV files delivered to the lending desk."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_contains,
    bit_xor,
    coalesce,
    col,
    count,
    when,
    xxhash64,
)

from lendspark.sources.csv_lines import (
    CsvFiles,
    cell,
    get_column_position,
    parse_number,
)
from lendspark.sources.keyed_csv import write_partitioned_csv
from lendspark.workspace import batched_file_listing, get_shuffle_partitions, spread

# Mappings from DataFrame column names to CSV header names.
RATE_HEADER = {
    "bar_date": "Date",
    "ticker": "Ticker",
    "borrow_rate": "SyntheticBorrowRate",
}
ALLOCATION_HEADER = {
    "ticker": "Ticker",
    "predicted_rate": "PredictedBorrowRate",
    "allocation_shares": "AllocationShares",
}
RATE_SCHEMA = "Date date, Ticker string, SyntheticBorrowRate double"
ALLOCATION_SCHEMA = "Ticker string, PredictedBorrowRate double, AllocationShares bigint"
# Standard CSV quoting, with whitespace trimming disabled to preserve tickers exactly.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_rates_csv(
    rates_df: DataFrame, output_dir: str, per: Sequence[str] = ()
) -> None:
    """Write rates in ``row_no`` order, partitioned by the ``per`` columns."""
    _write_sorted_csv(rates_df, RATE_HEADER, "row_no", output_dir, per)


def write_and_verify_rates_csv(
    rates_df: DataFrame, output_dir: str
) -> dict[str, int | None]:
    """Write rates in ``row_no`` order, verify the files, and return the counts and checksum observed during the write."""
    observation = Observation()
    # Observe after the sort, otherwise its range partitioning sample would count the rows a second time.
    _write_csv(
        rates_df.orderBy("row_no").observe(observation, *_rate_validation_metrics()),
        RATE_HEADER,
        output_dir,
        (),
    )
    verify_rates_csv(rates_df.sparkSession, output_dir, observation.get)
    return observation.get


def write_allocations_csv(
    allocations_df: DataFrame, output_dir: str, per: Sequence[str] = ()
) -> None:
    """Write ranked allocations, largest first. With ``per``, partition by those columns with one file per partition."""
    if per:
        sorted_df = spread(allocations_df, *per).sortWithinPartitions(
            *per, "allocation_rank"
        )
        _write_csv(sorted_df, ALLOCATION_HEADER, output_dir, per)
    else:
        _write_sorted_csv(
            allocations_df, ALLOCATION_HEADER, "allocation_rank", output_dir
        )


def read_rates_csv(
    spark: SparkSession,
    path: str,
    line_breaks_in_cells: bool = False,
    per: Sequence[str] = (),
) -> DataFrame:
    """Read rate files in the standard column order. Empty rates become null; header mismatches and malformed lines fail.

    ``line_breaks_in_cells`` makes files unsplittable, so it is only suitable for part files.
    ``per`` names the integer partition columns.
    """
    return _read(spark, path, RATE_SCHEMA, RATE_HEADER, line_breaks_in_cells, per)


def verify_rates_csv(
    spark: SparkSession, output_dir: str, expected_metrics: Mapping[str, int | None]
) -> None:
    """Read rate files back and raise unless their counts and checksum match those returned by the writer."""
    actual_metrics = (
        read_rates_csv(spark, output_dir, line_breaks_in_cells=True)
        .agg(*_rate_validation_metrics())
        .first()
    )
    if actual_metrics.asDict() != expected_metrics:
        raise OSError(
            f"the rate files in {output_dir} do not hold the rates that were written"
        )


def read_allocations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read allocation files written by ``write_allocations_csv``."""
    return _read(
        spark, path, ALLOCATION_SCHEMA, ALLOCATION_HEADER, line_breaks_in_cells=True
    )


def parse_rate_lines(files: CsvFiles) -> DataFrame:
    """Parse other desks' rate files, matching columns by name. ``reason`` is the rejection reason, or null if valid."""
    records_df = files.records(
        ticker_column=get_column_position(RATE_HEADER["ticker"]),
        rate_column=get_column_position(RATE_HEADER["borrow_rate"]),
    )
    return records_df.dropna(subset=["ticker_column", "rate_column"]).select(
        "file_id",
        cell("ticker_column").alias("ticker"),
        col("date").alias("rate_date"),
        parse_number(cell("rate_column")).alias("borrow_rate"),
        coalesce("line_fault", when(cell("ticker_column") == "", "empty_ticker")).alias(
            "reason"
        ),
    )


def find_rejected_rate_files(files: CsvFiles) -> DataFrame:
    """Return the files that ``parse_rate_lines`` skips, each with its ``reason``."""
    has_required_columns = array_contains(
        "names", RATE_HEADER["ticker"]
    ) & array_contains("names", RATE_HEADER["borrow_rate"])
    header_error = coalesce("file_fault", when(~has_required_columns, "missing_column"))
    return files.headers().select("file_id", header_error.alias("reason")).dropna()


def _rate_validation_metrics() -> list[Column]:
    checksum = bit_xor(xxhash64(*RATE_HEADER))
    return [
        count("*").alias("rows"),
        count("borrow_rate").alias("rates"),
        checksum.alias("checksum"),
    ]


def _write_sorted_csv(
    df: DataFrame,
    header: Mapping[str, str],
    order_by: str,
    output_dir: str,
    per: Sequence[str] = (),
) -> None:
    """Write sorted rows. Large outputs span several part files, whose file name order follows the sort order."""
    if per:
        num_partitions = get_shuffle_partitions(df.sparkSession)
        sorted_df = df.repartitionByRange(
            num_partitions, *per, order_by
        ).sortWithinPartitions(*per, order_by)
    else:
        sorted_df = df.orderBy(order_by)
    _write_csv(sorted_df, header, output_dir, per)


def _write_csv(
    sorted_df: DataFrame, header: Mapping[str, str], output_dir: str, per: Sequence[str]
) -> None:
    renamed_df = sorted_df.select(
        *per, *(col(column).alias(name) for column, name in header.items())
    )
    write_partitioned_csv(renamed_df, output_dir, per, **CSV_OPTIONS)


def _read(
    spark: SparkSession,
    path: str,
    schema: str,
    header: Mapping[str, str],
    line_breaks_in_cells: bool,
    per: Sequence[str] = (),
) -> DataFrame:
    schema = ", ".join([schema, *(f"{name} bigint" for name in per)])
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, mode="FAILFAST", enforceSchema=False
    )
    if line_breaks_in_cells:
        reader = reader.options(multiLine=True, lineSep="\n")
    with batched_file_listing(spark):
        df = reader.csv(path)
    if per:
        df = df.coalesce(get_shuffle_partitions(spark))
    if unexpected_columns := set(df.columns) - {*header.values(), *per}:
        raise ValueError(
            f"{path} holds separate files for each {', '.join(unexpected_columns)}; name one of its subfolders"
        )
    return df.select(
        *per, *(col(name).alias(column) for column, name in header.items())
    ).fillna({"ticker": ""})
