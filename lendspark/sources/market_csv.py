"""Read and write wide-format market CSV files: ``Date``, every ``TICKER_Close``, then every ``TICKER_Volume``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    exists,
    get,
    inline_outer,
    lag,
    left,
    length,
    lit,
    nullif,
    regexp_replace,
    repeat,
    replace,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from lendspark.operators.series import Series
from lendspark.sources.csv_lines import DATE_COLUMN, CsvFiles, cell, parse_number
from lendspark.sources.keyed_csv import write_partitioned_csv
from lendspark.workspace import materialize, spread

CLOSE_SUFFIX = "_Close"
VOLUME_SUFFIX = "_Volume"
REQUEST_ID_COLUMN = "request_id"
# Cells are never quoted, so exported headers percent-encode delimiters and line breaks.
# A percent sign is encoded only where it would be mistaken for one of these escape sequences.
HEADER_ESCAPES = {"%": "%25", ",": "%2C", "\r": "%0D", "\n": "%0A"}


def market_rows(files: CsvFiles, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot valid files to one row per well-formed line and ticker. Non-numeric cells become null."""
    return _explode_ticker_cells(files).select(
        "file_id",
        "line_no",
        "ticker",
        col("date").alias("bar_date"),
        parse_number(cell("close_column")).alias("close_price"),
        parse_number(cell("volume_column")).alias("volume"),
        *keep,
    )


def validate_market_header(spark: SparkSession, path: str) -> None:
    """Raise unless every file under a path has unique column names, including ``Date``, a close and a volume."""

    def missing_column_error(suffix: str) -> Column:
        return when(
            ~exists("names", lambda name: name.endswith(suffix)),
            f"no{suffix.lower()}_column",
        )

    header_error = coalesce(
        "file_fault",
        missing_column_error(CLOSE_SUFFIX),
        missing_column_error(VOLUME_SUFFIX),
    )
    if (
        reason := CsvFiles.from_folder(spark, path)
        .headers()
        .agg(F.min(header_error))
        .first()[0]
    ):
        raise ValueError(
            f"{path} holds a file that is not a wide market file: {reason}"
        )


def find_market_file_errors(files: CsvFiles) -> DataFrame:
    """Return invalid files (reported at line 1) and lines that fail validation, each with the first matching reason."""
    file_errors_df = files.headers().select(
        "file_id",
        lit(1).alias("line_no"),
        col("file_fault").alias("reason"),
        col("header").alias("line_text"),
    )
    numeric_mask = transform(
        "names", lambda name: name.endswith(CLOSE_SUFFIX) | name.endswith(VOLUME_SUFFIX)
    )
    parse_failures = zip_with(
        "cells",
        "numeric",
        lambda text, is_numeric: is_numeric
        & (text != "")
        & parse_number(text).isNull(),
    )
    lines_df = files.records(numeric=numeric_mask).select(
        "file_id",
        "line_no",
        "line_text",
        "date",
        "line_fault",
        array_contains(parse_failures, True).alias("bad_number"),
    )

    def add_error_reason(df: DataFrame, window: WindowSpec) -> DataFrame:
        out_of_order = col("date") <= lag("date").over(window)
        quality_issue = when(col("bad_number"), "bad_number").when(
            out_of_order, "date_order"
        )
        return df.withColumn("reason", coalesce("line_fault", quality_issue))

    # Also partition by line_fault so that a well-formed line is only compared with other well-formed lines.
    validated_df = (
        Series.of(lines_df, ["file_id", "line_fault"], ["line_no"])
        .trailing(1, add_error_reason)
        .rows
    )
    return file_errors_df.unionByName(
        validated_df.select(*file_errors_df.columns)
    ).filter(col("reason").isNotNull())


def format_market_lines(tickers_df: DataFrame, bars_df: DataFrame) -> DataFrame:
    """Format each ``line`` of the wide CSV file for every request with bars. Header lines have a null ``bar_date``.

    ``tickers_df`` has each request's sorted ``tickers``. ``bars_df`` has request_id, bar_date, close_price
    and volume, plus ``slot`` (the ticker's 0-based index in that list) and ``width`` (the list's length).
    """
    bar_struct = struct(
        "slot", col("close_price").cast("string"), col("volume").cast("string")
    )
    bars_by_date_df = bars_df.groupBy("request_id", "width", "bar_date").agg(
        sort_array(
            collect_list(bar_struct.cast("struct<slot:int,close:string,volume:string>"))
        ).alias("present")
    )
    line = concat(
        col("bar_date").cast("string"),
        _format_sparse_cells("close"),
        _format_sparse_cells("volume"),
    )
    escaped_tickers = transform("tickers", _escape_ticker)
    header = concat_ws(
        ",",
        lit(DATE_COLUMN),
        _add_suffix(escaped_tickers, CLOSE_SUFFIX),
        _add_suffix(escaped_tickers, VOLUME_SUFFIX),
    )
    lines_df = materialize(
        bars_by_date_df.select("request_id", "bar_date", line.alias("line"))
    )
    request_ids_df = lines_df.select("request_id").distinct()
    headers_df = tickers_df.join(request_ids_df, "request_id").select(
        "request_id", header.alias("line")
    )
    return lines_df.unionByName(headers_df, allowMissingColumns=True)


def write_market_files(lines_df: DataFrame, output_dir: str) -> None:
    """Write ``market_lines`` as one file per request, under ``folder/request_id=<id>``."""
    sorted_df = spread(lines_df, REQUEST_ID_COLUMN).sortWithinPartitions(
        REQUEST_ID_COLUMN, col("bar_date").asc_nulls_first()
    )
    # Each line is written as a single cell. It never contains this separator, so the writer does not quote it.
    write_partitioned_csv(
        sorted_df.drop("bar_date"),
        output_dir,
        [REQUEST_ID_COLUMN],
        sep="\r",
        lineSep="\n",
        escapeQuotes=False,
    )


def read_exported_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the cells of files written by ``write_market_files``, with their line and column numbers."""
    return _explode_ticker_cells(CsvFiles.from_folder(spark, input_dir)).select(
        col("file_id").alias(REQUEST_ID_COLUMN),
        "line_no",
        col("date").alias("bar_date"),
        _unescape_ticker(col("ticker")).alias("ticker"),
        "close_column",
        "volume_column",
        cell("close_column").try_cast("double").alias("close_price"),
        nullif(cell("volume_column"), lit("")).cast("long").alias("volume"),
    )


def pivot_to_wide(bars_df: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Pivot the current bars of the given tickers to the wide file's schema."""
    tickers = sorted(set(tickers))
    agg_exprs = [
        F.max(when(col("ticker") == ticker, col(field))).alias(ticker + suffix)
        for field, suffix in (("close_price", CLOSE_SUFFIX), ("volume", VOLUME_SUFFIX))
        for ticker in tickers
    ]
    filtered_df = bars_df.filter(col("ticker").isin(tickers)).withColumnRenamed(
        "bar_date", DATE_COLUMN
    )
    return (
        filtered_df.groupBy(DATE_COLUMN).agg(*agg_exprs)
        if agg_exprs
        else filtered_df.select(DATE_COLUMN)
    )


def _explode_ticker_cells(files: CsvFiles) -> DataFrame:
    """Return one row per well-formed line and ticker, with the line's cells and the close and volume column positions."""

    def parse_column_name(name: Column, index: Column) -> Column:
        suffix = when(name.endswith(CLOSE_SUFFIX), CLOSE_SUFFIX).when(
            name.endswith(VOLUME_SUFFIX), VOLUME_SUFFIX
        )
        ticker = left(name, length(name) - length(suffix))
        return struct(
            ticker.alias("ticker"), suffix.alias("suffix"), (index + 1).alias("column")
        )

    def pair_close_with_volume(field: Column, index: Column) -> Column:
        next_field = get("fields", index + 1)
        volume_column = when(
            next_field["ticker"] == field["ticker"], next_field["column"]
        ).alias("volume_column")
        pair = struct(
            field["ticker"].alias("ticker"),
            field["column"].alias("close_column"),
            volume_column,
        )
        return when(field["suffix"] == CLOSE_SUFFIX, pair)

    # Sorting puts each ticker's volume right after its close, which avoids searching a very wide header per ticker.
    records_df = files.records(
        fields=sort_array(transform("names", parse_column_name)),
        tickers=array_compact(transform("fields", pair_close_with_volume)),
    )
    # Filter after the explode so that Spark does not parse every line and header again to evaluate the predicate.
    tickers = when(col("line_fault").isNull(), col("tickers"))
    return records_df.select("*", inline_outer(tickers)).dropna(subset="ticker")


def _format_sparse_cells(field: str) -> Column:
    """Format the sorted ``present`` entries as ``width`` comma-prefixed cells, leaving missing slots empty."""

    def prefix_with_commas(entry: Column, index: Column) -> Column:
        previous_slot = coalesce(get("present", index - 1)["slot"], lit(-1))
        return concat_ws(
            "", repeat(lit(","), entry["slot"] - previous_slot), entry[field]
        )

    trailing_empty_count = col("width") - 1 - element_at("present", -1)["slot"]
    return concat_ws(
        "",
        transform("present", prefix_with_commas),
        repeat(lit(","), trailing_empty_count),
    )


def _add_suffix(names: Column, suffix: str) -> Column:
    return transform(names, lambda name: concat(name, lit(suffix)))


def _escape_ticker(ticker: Column) -> Column:
    escape_lookahead = f"(?={'|'.join(code[1:] for code in HEADER_ESCAPES.values())})"
    for char, code in HEADER_ESCAPES.items():
        ticker = regexp_replace(ticker, char + escape_lookahead * (char == "%"), code)
    return ticker


def _unescape_ticker(name: Column) -> Column:
    for char, code in reversed(HEADER_ESCAPES.items()):
        name = replace(name, lit(code), lit(char))
    return name
