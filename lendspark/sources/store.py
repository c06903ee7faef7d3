"""A job's output directory, with atomic commits across multiple tables.

Spark's overwrite mode deletes the old data before the new data is complete. Here every write goes
to a new directory, and a small commit file then lists the current directories::

    <root>/allocations/000002-5f1c09ab/part-....parquet
    <root>/_commits/000000000002-77aa10c3.json

Readers use the latest commit, so a rerun replaces earlier output and a job that fails midway
leaves the previous state readable. A store supports only one writer at a time.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections import deque
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendspark.sources.filesystem import FileSystem
from lendspark.workspace import new_temp_dir, batched_file_listing

PARTITION = "part"
UNPARTITIONED = ""
# Retention window: a reader of a running stream's tables has this many commits to finish before its files may be deleted.
KEPT_COMMITS = 40
SMALL_PAGES = {"parquet.page.row.count.limit": 1_000}


class Store:
    """Named tables and file sets under one root, which defaults to a new temporary directory on shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or new_temp_dir(spark)).rstrip("/")
        self._files = FileSystem(spark, self.root)
        self._state = self._newest_commit()
        self._made_here: set[str] = set()
        self._still_needed: deque[set[str]] = deque(maxlen=KEPT_COMMITS)

    @property
    def revision(self) -> int:
        """The number of the current or in-progress commit; 0 for an empty store."""
        return self._state["revision"]

    @property
    def notes(self) -> dict[str, Any]:
        """Small JSON metadata, such as metrics and progress, that is committed with the tables."""
        return self._state["notes"]

    def __contains__(self, name: str) -> bool:
        return name in self._state["folders"]

    def __iter__(self) -> Iterator[str]:
        return iter(self._state["folders"])

    def folders(self, name: str) -> dict[str, list[str]]:
        """Return the directories that make up each partition of an output."""
        return {
            partition: [f"{self.root}/{folder}" for folder in folders]
            for partition, folders in self._state["folders"].get(name, {}).items()
        }

    def size(self, folder: str) -> int:
        """Return the size in bytes of one of the store's directories."""
        return self._files.size(folder)

    def path(self, name: str) -> str:
        """Return the current directory of an unpartitioned output."""
        self._require(name)
        return self.folders(name)[UNPARTITIONED][0]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        self._require(name)
        partition_paths = [
            paths
            for key, paths in self.folders(name).items()
            if partitions is None or key in partitions
        ]
        return self.read_folders(
            name, [path for paths in partition_paths for path in paths]
        )

    def read_folders(self, name: str, paths: Collection[str]) -> DataFrame:
        """Read specific directories of a table using its stored schema."""
        schema = StructType.fromJson(self._state["schemas"][name])
        with batched_file_listing(self.spark):
            return self.spark.read.schema(schema).parquet(*paths)

    @contextmanager
    def transaction(self) -> Iterator[Store]:
        """Atomically commit all writes in the block on exit, or roll back if it raises."""
        previous_state = self._state
        self._state = {
            **copy.deepcopy(previous_state),
            "revision": previous_state["revision"] + 1,
        }
        try:
            yield self
            commit_path = f"_commits/{self.revision:012d}-{uuid.uuid4().hex[:8]}.json"
            self._files.create_atomically(
                f"{self.root}/{commit_path}", json.dumps(self._state)
            )
        except BaseException:
            self._state = previous_state
            raise
        self._retire_superseded(commit_path)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return it read back from storage."""
        self.write_files(name, df.write.parquet)
        self._state["schemas"][name] = df.schema.jsonValue()
        return self.read(name)

    def write_files(self, name: str, write: Callable[[str], None]) -> str:
        """Overwrite an output by calling ``write`` with a new directory, and return that directory's path."""
        folder = self._new_folder(name)
        write(f"{self.root}/{folder}")
        self._state["folders"][name] = {UNPARTITIONED: [folder]}
        return self.path(name)

    def drop(self, name: str) -> None:
        """Remove an output and its ``notes`` entry from the store without deleting its files."""
        for section in ("folders", "schemas", "notes"):
            self._state[section].pop(name, None)

    def append(
        self,
        name: str,
        df: DataFrame,
        partition: Column,
        replacing: Collection[str] = (),
        sort_by: str | None = None,
    ) -> dict[str, str]:
        """Append rows to an integer-partitioned table, superseding the directories in ``replacing``.

        With ``sort_by``, files use small Parquet pages so that filters on that column can skip most of the data.
        Returns the new directory of each partition that received rows.
        """
        folder = self._new_folder(name)
        # Rebalancing writes one file per small partition and splits large partitions across many tasks.
        partitioned_df = df.withColumn(PARTITION, partition).hint(
            "rebalance", PARTITION
        )
        writer = partitioned_df.write
        if sort_by:
            writer = partitioned_df.sortWithinPartitions(
                PARTITION, sort_by
            ).write.options(**SMALL_PAGES)
        writer.partitionBy(PARTITION).parquet(f"{self.root}/{folder}")
        self._state["schemas"][name] = df.schema.jsonValue()
        partitions = self._state["folders"].setdefault(name, {})
        for key, folders in partitions.items():
            partitions[key] = [
                path for path in folders if f"{self.root}/{path}" not in replacing
            ]
        written_paths = {}
        for child in self._files.names(f"{self.root}/{folder}"):
            column, _, key = child.partition("=")
            if column == PARTITION:
                partitions.setdefault(key, []).append(f"{folder}/{child}")
                written_paths[key] = f"{self.root}/{folder}/{child}"
        return written_paths

    def _require(self, name: str) -> None:
        if name not in self:
            raise FileNotFoundError(f"{self.root} holds no committed {name}")

    def _newest_commit(self) -> dict[str, Any]:
        commits = [
            name
            for name in self._files.names(f"{self.root}/_commits")
            if name.endswith(".json")
        ]
        if not commits:
            return {"revision": 0, "folders": {}, "schemas": {}, "notes": {}}
        return json.loads(self._files.read_text(f"{self.root}/_commits/{commits[-1]}"))

    def _new_folder(self, name: str) -> str:
        folder = f"{name}/{self.revision:06d}-{uuid.uuid4().hex[:8]}"
        self._made_here.add(folder)
        return folder

    def _retire_superseded(self, commit_path: str) -> None:
        """Delete paths written by this instance that no retained commit references. Other runs' output is never deleted."""
        referenced_folders = {
            folder.partition(f"/{PARTITION}=")[0]
            for partitions in self._state["folders"].values()
            for folders in partitions.values()
            for folder in folders
        }
        self._made_here.add(commit_path)
        self._still_needed.append({commit_path, *referenced_folders})
        for expired_path in self._made_here.difference(*self._still_needed):
            self._files.remove(f"{self.root}/{expired_path}")
            self._made_here.remove(expired_path)
