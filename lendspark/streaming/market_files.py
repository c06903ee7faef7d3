"""Micro-batch handler that merges incoming wide-format market files into one long-format table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lendspark.functions.dates import year_month_key
from lendspark.operators.versions import newest_file_rows
from lendspark.publishing import report_reason_counts
from lendspark.sources.csv_lines import CsvFiles
from lendspark.sources.keyed_table import DerivedTable, KeyedTable
from lendspark.sources.market_csv import find_market_file_errors, market_rows
from lendspark.sources.store import Store


def market_table(store: Store) -> KeyedTable:
    """Return the market table: one row per ticker and date, from the newest file that has a value for it."""
    return KeyedTable(store, "market", year_month_key("bar_date"), newest_file_rows)


def quarantine_table(store: Store) -> DerivedTable:
    """Return the table of all invalid files and suspect lines received so far."""
    return DerivedTable(store, "quarantine", lit(0), ["file_id", "line_no"])


def merge_market_files(store: Store, arrivals: DataFrame) -> None:
    """Upsert a batch of files, one per row. Each is parsed using its own header, so new tickers need no restart."""
    if "path" in arrivals.columns:
        DerivedTable(store, "files", lit(0), ["file_id"]).upsert(
            arrivals.select("file_id", "path")
        )
    files = CsvFiles.from_archive(arrivals)
    market_table(store).upsert(
        market_rows(files, keep=["written_at"]).dropna(
            "all", subset=["close_price", "volume"]
        )
    )
    report_reason_counts(
        store,
        "quarantined",
        quarantine_table(store).upsert(find_market_file_errors(files)).rows,
    )
