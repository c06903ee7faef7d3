"""Read CSV files with differing schemas as numbered lines, each parsed against its own file's header.

Spark's CSV reader applies one schema to a whole directory, so it cannot read these files. Lines end
in LF or CRLF, and cells are split on commas without quoting or trimming. Files are processed in
chunks that each carry a copy of the header, so a very large file is distributed across many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    floor,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    row_number,
    sequence,
    size,
    split,
    substring_index,
    try_element_at,
    when,
    xxhash64,
)

from lendspark.functions.numeric import finite_or_null
from lendspark.functions.rolling import so_far
from lendspark.sources.paths import resolve_current_path
from lendspark.sources.tables import build_file_stream_reader
from lendspark.workspace import batched_file_listing, get_shuffle_partitions, spread

DATE_COLUMN = "Date"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
LINES_PER_CHUNK = 256
CHUNK_KEYS = ["file_id", "piece"]


def parse_date(value: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null if it is invalid."""
    return when(value.rlike(DATE_PATTERN), value.try_cast("date"))


def parse_number(value: Column) -> Column:
    """Parse a decimal number, returning null if it is invalid or not finite."""
    return when(value.rlike(NUMBER_PATTERN), finite_or_null(value.try_cast("double")))


def get_column_position(name: str) -> Column:
    """Return the 1-based position of a column in the header's ``names``, or null if it is missing."""
    return nullif(array_position("names", name).cast("int"), lit(0))


def cell(position: Column | str) -> Column:
    """Return a line's cell at a 1-based position, or null if there is none."""
    return try_element_at("cells", position)


def unpack_archive(archive_df: DataFrame, output_dir: str) -> None:
    """Write each ``csv_text`` of an archive table as a file under ``output_dir/file_id=<id>``."""
    # The writer appends a line separator to each text. Unlike LF, CRLF cannot merge with a truncated text's trailing CR.
    text_df = spread(archive_df.select("file_id", "csv_text"), "file_id")
    text_df.write.partitionBy("file_id").text(output_dir, lineSep="\r\n")


def list_file_paths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ``file_id`` and ``path`` of each file in a directory."""
    files_df = spark.read.load(
        resolve_current_path(spark, input_dir), "binaryFile", recursiveFileLookup=True
    )
    return files_df.select(_extract_file_id(), "path")


def stream_as_archive(
    spark: SparkSession, input_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream the files arriving in a directory as archive rows, including their ``path``."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    files_df = build_file_stream_reader(spark, files_per_batch).load(
        input_dir, "binaryFile", schema
    )
    written_at = col("modificationTime")
    text = col("content").cast("string")
    return files_df.select(
        _extract_file_id(),
        "path",
        written_at.alias("written_at"),
        text.alias("csv_text"),
    )


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files split into chunks of lines.

    ``lines`` has file_id, piece (the chunk id), place (the 1-based position in the chunk) and line_text.
    ``pieces`` has one row per chunk with file_id, piece, lines_before and header, which is null for an empty file.
    """

    lines: DataFrame
    pieces: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, input_dir: str) -> CsvFiles:
        """Read the files under a path, except zero-byte files, which Spark skips.

        A file alone in ``file_id=<id>/`` or ``request_id=<id>/`` takes that id. Any other file's id is a hash of its path.
        """
        with batched_file_listing(spark):
            text_df = spark.read.text(
                resolve_current_path(spark, input_dir),
                lineSep="\n",
                recursiveFileLookup=True,
            )
        # Each chunk is one input split, within which the generated ids preserve line order.
        lines_df = text_df.select(
            _extract_file_id(),
            col("_metadata.file_block_start").alias("piece"),
            regexp_replace("value", r"\r\z", "").alias("line_text"),
        )
        # Coalesce because Spark starts a task for every few files, however small, and each writes to every shuffle partition.
        lines_df = lines_df.coalesce(get_shuffle_partitions(spark)).withColumn(
            "arrival", monotonically_increasing_id()
        )
        lines_df = spread(lines_df, *CHUNK_KEYS)
        position_in_chunk = row_number().over(
            Window.partitionBy(*CHUNK_KEYS).orderBy("arrival")
        )
        cumulative_window = so_far(Window.partitionBy("file_id").orderBy("piece"))
        chunks_df = (
            lines_df.groupBy(*CHUNK_KEYS)
            .agg(
                count("*").alias("lines"),
                min_by("line_text", "arrival").alias("first_line"),
            )
            .select(
                "file_id",
                "piece",
                (F.sum("lines").over(cumulative_window) - col("lines")).alias(
                    "lines_before"
                ),
                first("first_line").over(cumulative_window).alias("header"),
            )
        )
        return cls(
            lines_df.select(*CHUNK_KEYS, position_in_chunk.alias("place"), "line_text"),
            chunks_df,
        )

    @classmethod
    def from_archive(cls, archive_df: DataFrame) -> CsvFiles:
        """Read an archive table with one file per row. Columns other than the text are carried onto every record."""
        indexed_lines = posexplode(split("csv_text", r"\r?\n")).alias(
            "index", "line_text"
        )
        lines_df = archive_df.select("file_id", indexed_lines).select(
            "file_id",
            floor(col("index") / LINES_PER_CHUNK).alias("piece"),
            (col("index") % LINES_PER_CHUNK + 1).alias("place"),
            "line_text",
        )
        first_line = substring_index(concat("csv_text", lit("\r\n")), "\n", 1)
        has_text = ~col("csv_text").isin("", BYTE_ORDER_MARK)
        header = when(
            has_text, regexp_replace(first_line, rf"\A{BYTE_ORDER_MARK}|\r\z", "")
        )
        newline_count = coalesce(regexp_count("csv_text", lit("\n")), lit(0))
        chunks_df = (
            archive_df.withColumn("header", header)
            .withColumn(
                "piece",
                explode(sequence(lit(0), floor(newline_count / LINES_PER_CHUNK))),
            )
            .withColumn("lines_before", col("piece") * LINES_PER_CHUNK)
        )
        return cls(spread(lines_df, *CHUNK_KEYS), chunks_df.drop("csv_text"))

    def headers(self) -> DataFrame:
        """Return one row per file with its header, column ``names`` and ``file_fault`` (null if valid)."""
        return _validate_header(self.pieces).filter(col("lines_before") == 0)

    def records(self, **header_exprs: Column) -> DataFrame:
        """Return the non-empty data lines of every file with a valid header.

        Rows have line_no, line_text, cells, date and ``line_fault`` (null if valid). ``header_exprs`` adds
        columns, in order, that are derived from the header's ``names`` and so are computed once per chunk.
        """
        chunks_df = _validate_header(spread(self.pieces, *CHUNK_KEYS)).filter(
            col("file_fault").isNull()
        )
        for name, column in {
            "width": size("names"),
            "date_column": get_column_position(DATE_COLUMN),
            **header_exprs,
        }.items():
            chunks_df = chunks_df.withColumn(name, column)
        chunks_df = chunks_df.drop("header", "names", "file_fault")
        line_error = when(size("cells") != col("width"), "cell_count").when(
            col("date").isNull(), "bad_date"
        )
        # Spark's size estimates ignore the explode into lines, so without the hint it may broadcast all of them.
        return (
            self.lines.join(chunks_df.hint("shuffle_hash"), CHUNK_KEYS)
            .withColumn("line_no", (col("lines_before") + col("place")).cast("int"))
            .filter((col("line_no") > 1) & (col("line_text") != ""))
            .withColumn("cells", split("line_text", ","))
            .withColumn("date", parse_date(cell("date_column")))
            .withColumn("line_fault", line_error)
            .drop("piece", "place", "lines_before", "width", "date_column")
        )


def _extract_file_id() -> Column:
    path = col("_metadata.file_path")
    id_from_path = regexp_extract(path, r"/(?:file|request)_id=(-?[0-9]+)/[^/]*\z", 1)
    return coalesce(
        nullif(id_from_path, lit("")).try_cast("long"), xxhash64(path)
    ).alias("file_id")


def _validate_header(chunks_df: DataFrame) -> DataFrame:
    header_error = (
        when(col("header").isNull(), "empty_file")
        .when(get_column_position(DATE_COLUMN).isNull(), "no_date_column")
        .when(size(array_distinct("names")) < size("names"), "repeated_column")
    )
    return chunks_df.withColumn("names", split("header", ",")).withColumn(
        "file_fault", header_error
    )
