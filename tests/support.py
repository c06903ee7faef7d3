"""Helpers for building small input tables and for comparing results."""

import math
import re
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from importlib import import_module
from importlib.util import find_spec
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from lendspark.operators.skew import MAX_BROADCAST_BYTES_KEY, MAX_GROUP_ROWS_KEY
from lendspark.sources.filesystem import FileSystem
from lendspark.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
FILE_COUNTER = count()
# Force the large-data code paths on small tables: groups are split and broadcast joins are disabled.
LARGE_DATA_CONF = {
    MAX_GROUP_ROWS_KEY: "1",
    MAX_BROADCAST_BYTES_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def day(offset):
    """Return the date ``offset`` days after 2025-01-01."""
    return date(2025, 1, 1) + timedelta(days=offset)


def make_timestamp(days=0, seconds=0):
    """Return the timestamp at the given offset from 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=days, seconds=seconds)


def deliver(data_dir, table_name, rows):
    """Append rows (tuples or dicts) to an input table as one Parquet file and return the data directory."""
    schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[table_name].split(", "))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"{next(FILE_COUNTER):06d}.parquet",
    )
    return str(data_dir)


def append_daily_bars(data_dir, bars):
    """Append daily bars given as (ticker, day offset, close, volume[, fetch day offset]) tuples."""
    rows = [
        (
            ticker,
            day(offset),
            None,
            None,
            None,
            close,
            volume,
            make_timestamp(*fetch_offset),
        )
        for ticker, offset, close, volume, *fetch_offset in bars
    ]
    return deliver(data_dir, "daily_bars", rows)


@contextmanager
def rows_scanned(spark):
    """Yield a list that is filled on exit with the output row count of each Parquet scan run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    row_counts = []
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_id = get_last_execution_id()
    yield row_counts
    for execution_id in range(previous_id + 1, get_last_execution_id() + 1):
        metrics = dict(
            re.findall(
                r"^(\d+) -> ([\d,]+)$",
                status_store.executionMetrics(execution_id).mkString("\n"),
                re.M,
            )
        )
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan parquet"):
                metric_id = re.search(
                    r"number of output rows,(\d+)", node.metrics().toString()
                )[1]
                row_counts += (
                    [int(metrics[metric_id].replace(",", ""))]
                    if metric_id in metrics
                    else []
                )


def read_table_rows(data_dir, table_name):
    """Read an input table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query over the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(sql))


@contextmanager
def jobs_started(spark):
    """Yield a list that is filled on exit with the IDs of the Spark jobs started in the block."""
    sc = spark.sparkContext
    group_id = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def get_reference_sql(job):
    """Return the SQL constant named after the job from its sibling ``_sql`` module, or None if there is none."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def fetch_sql_rows(data_dir, sql):
    """Run a DuckDB query and return its rows as dicts."""
    return run_sql(data_dir, sql).to_pylist()


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual, expected):
    """Assert that two lists of tuples are equal, ignoring row order and floating-point rounding."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            _is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{tuple(actual_row)} != {tuple(expected_row)}"


def reference_greedy_allocation(
    candidates, budget=1_000_000, cap_fraction=0.2, liquidity_fraction=0.05
):
    """Greedily allocate one book of (ticker, rate, volume) tuples in pure Python."""
    shares, remaining = {}, budget
    for ticker, rate, volume in sorted(
        candidates, key=lambda candidate: (-candidate[1], candidate[0])
    ):
        shares[ticker] = (
            min(remaining, int(cap_fraction * budget), int(liquidity_fraction * volume))
            if rate > 0
            else 0
        )
        remaining -= shares[ticker]
    return shares


def read_part_file_lines(directory):
    """Read the lines of all part files in a directory, in file name order."""
    return [
        line
        for part in sorted(Path(directory).glob("part-*"))
        for line in part.read_text().splitlines()
    ]


class Stopped(Exception):
    """Raised to simulate a killed process."""


def crash_at_commit(commit_number, after_writing=False):
    """Return a context manager that raises ``Stopped`` at the given store commit (1-based).

    The crash happens before the commit is written, unless ``after_writing`` is set.
    """
    commit_counter = count(1)
    original_create = FileSystem.create_atomically

    def create_or_crash(fs, path, text):
        should_crash = next(commit_counter) == commit_number
        if after_writing or not should_crash:
            original_create(fs, path, text)
        if should_crash:
            raise Stopped

    return patch.object(FileSystem, "create_atomically", create_or_crash)


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row):
    non_floats = [
        (index, value)
        for index, value in enumerate(row)
        if value is not None and not isinstance(value, float)
    ]
    return non_floats, [
        (index, value) for index, value in enumerate(row) if isinstance(value, float)
    ]


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
