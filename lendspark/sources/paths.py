"""Resolve user-supplied input paths, which may be files, directories, globs or the outputs of upstream jobs."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from lendspark.sources.filesystem import FileSystem
from lendspark.sources.store import Store


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Resolve ``<store root>/<name>`` to its latest committed version. Return any other path unchanged."""
    root, _, name = FileSystem(spark, path).address(path).rpartition("/")
    store = Store(spark, root)
    return store.path(name) if name in store else path


@dataclass(frozen=True)
class InputPath:
    """An input path and a sample data file, if it has any, used to detect its format and layout."""

    path: str
    example: str | None

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> InputPath:
        """Resolve a path, which must exist, and find a sample data file."""
        fs = FileSystem(spark, path)
        path = fs.address(resolve_current_path(spark, path))
        return cls(path, fs.first_data_file(path))

    @property
    def is_csv(self) -> bool:
        """Whether the input is CSV rather than Parquet. Of the two, only an empty CSV output can have no data files."""
        return self.example is None or bool(
            re.search(r"\.csv(\.\w+)?\Z", self.example, re.IGNORECASE)
        )

    @property
    def is_spark_output(self) -> bool:
        """Whether the input consists of Spark part files, each small enough for one task."""
        return self.example is None or self.example.rpartition("/")[2].startswith(
            "part-"
        )

    def is_split_by(self, column: str) -> bool:
        """Return whether the data files, if any, are partitioned into ``<column>=<value>`` subdirectories."""
        return self.example is None or f"/{column}=" in self.example.removeprefix(
            self.path
        )
