"""Cluster utilities for parallelism, session settings and shared storage that survives executor loss."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from lendspark.sources.filesystem import FileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
LIBRARY_ARCHIVE = "lendspark-library.zip"
# Spark rejects a second archive with the same name, so prevent concurrent jobs from each adding one.
_DISTRIBUTION_LOCK = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="lendspark-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def get_named_dir(spark: SparkSession, name: str) -> str:
    """Return a path for ``name`` under the shared directory that is stable across runs."""
    return f"{get_shared_dir(spark)}/lendspark/{name}"


def new_temp_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return get_named_dir(spark, f"runs/{uuid.uuid4().hex}")


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per session, so it only needs to be installed on the driver."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _DISTRIBUTION_LOCK:
        if not package_dir.is_dir() or any(
            name.endswith(LIBRARY_ARCHIVE) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        path = f"{new_temp_dir(spark)}/{LIBRARY_ARCHIVE}"
        fs = FileSystem(spark, path)
        fs.create_atomically(path, buffer.getvalue())
        sc.addPyFile(fs.address(path))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count, ahead of work that is expensive for its input size.

    Adaptive query execution coalesces partitions by shuffle size, and would otherwise run such work in a few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def batched_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap file listing parallelism. By default Spark launches one listing task per directory."""
    return configured(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_shuffle_partitions(
                spark
            )
        },
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(
    rows: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back. Use this for iterative self-joins.

    A checkpoint inherits its plan's size estimate. Each self-join squares that estimate, and after a few
    dozen iterations the multiplication dominates planning time. A Parquet table reports its actual size.
    """
    path = new_temp_dir(rows.sparkSession)
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def as_columns(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet so that repeated scans benefit from column pruning and vectorized reads.

    A checkpoint is fully deserialized, row by row, on every scan. Dictionary encoding is disabled for
    double and bigint columns because their values rarely repeat.
    """
    numeric_cols = [
        name for name, dtype in rows.dtypes if dtype in ("double", "bigint")
    ]
    return materialize_as_table(
        rows, {f"parquet.enable.dictionary#{name}": "false" for name in numeric_cols}
    )
