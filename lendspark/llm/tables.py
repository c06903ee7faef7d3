"""Helpers for reading and joining corpus tables, and for isolating input columns from temporary columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, length, struct

from lendspark.operators.skew import GroupSizes, fits_broadcast
from lendspark.sources.filesystem import FileSystem
from lendspark.sources.tables import get_table_path
from lendspark.workspace import materialize

ROW_COLUMN = "row"
ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a data directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents", key: str = "doc_id"
) -> DataFrame:
    """Read a text table. A single file of one row group would be scanned by one task, so repartition it by ``key``."""
    df = read_table(spark, data_dir, name)
    path = get_table_path(data_dir, name)
    fs = FileSystem(spark, path)
    if fs.is_file(path) and fs.size(path) <= ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism, key)
    return df


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias(ROW_COLUMN)


def unpack_rows(df: DataFrame) -> DataFrame:
    """Restore the columns packed by ``pack_row``."""
    return df.select(f"{ROW_COLUMN}.*")


def replace_row_text(df: DataFrame, text: Column) -> Column:
    """The struct ``row`` of ``rows`` with another text, and with that text's length if it has n_chars."""
    row_schema = df.schema[ROW_COLUMN].dataType
    updated_row = col(ROW_COLUMN).withField("text", text)
    if "n_chars" not in row_schema.names:
        return updated_row
    return updated_row.withField(
        "n_chars", length(text).cast(row_schema["n_chars"].dataType)
    )


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialized table with few rows per key. Broadcast it if small enough, otherwise salt hot keys."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return GroupSizes.measure(df, join_keys).lookup(df, lookup_df, how)


def filter_by_doc_ids(docs_df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join documents on ``doc_id``. A small ``ids_df`` is broadcast to avoid shuffling the texts."""
    ids_df = materialize(ids_df.select("doc_id").distinct())
    keyed_df = docs_df.select(pack_row(), "doc_id")
    return unpack_rows(
        keyed_df.join(
            broadcast(ids_df) if fits_broadcast(ids_df) else ids_df, "doc_id", how
        )
    )
