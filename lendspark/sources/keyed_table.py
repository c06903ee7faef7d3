"""Merge-on-read tables whose upsert cost scales with the size of the change rather than the table."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, lit, max_by, when

from lendspark.operators.skew import semi_join
from lendspark.operators.versions import deduplicate_latest
from lendspark.sources.store import Store

REVISION = "_revision"
# A partition's newer directories are compacted once upserts have left it with more than this many.
MAX_FOLDERS = 8
# Changes to at most this many keys are looked up with predicate pushdown. Larger changes scan their partitions.
MAX_FILTER_KEYS = 500


@dataclass(frozen=True)
class UpsertResult:
    """The rows and partitions written by one upsert."""

    rows: DataFrame
    partitions: frozenset[str]


class KeyedTable:
    """A table in which upserts append rows and ``resolve`` deduplicates them by key on read or compaction.

    ``resolve`` must return the same result however its input is batched or duplicated, which makes
    upserts idempotent. All versions of a key must fall in the same ``partition``. ``sort_by`` may
    name an integer key column, which ``touched_by`` then uses for predicate pushdown.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        partition: Column,
        resolve: Callable[[DataFrame], DataFrame],
        sort_by: str | None = None,
    ) -> None:
        self.store = store
        self.name = name
        self.partition = partition
        self.resolve = resolve
        self.sort_by = sort_by

    def upsert(self, df: DataFrame) -> UpsertResult:
        """Insert new keys and update existing ones."""
        return self._append(self.resolve(df))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the current row for each key, optionally limited to the given partitions."""
        return self._current(partitions).drop(REVISION)

    def touched_by(
        self, upsert_result: UpsertResult, *keys: str, **derived_keys: Column
    ) -> DataFrame:
        """Return the current rows of every group affected by an upsert. A group must not span partitions."""
        changed_df = upsert_result.rows.withColumns(derived_keys)
        if not self._crowded(1) & upsert_result.partitions:
            return changed_df
        current_df = self.read(upsert_result.partitions).withColumns(derived_keys)
        if self.sort_by in keys:
            values = [
                value
                for (value,) in changed_df.select(self.sort_by)
                .distinct()
                .take(MAX_FILTER_KEYS + 1)
            ]
            if len(values) <= MAX_FILTER_KEYS:
                # Parquet skips pages per value for ORed equalities, but only by min/max range for a long IN list.
                current_df = current_df.filter(
                    " OR ".join(f"{self.sort_by} = {value:d}" for value in values)
                )
        return semi_join(current_df, changed_df.select(*keys, *derived_keys))

    def compact(self) -> None:
        """Compact each multi-directory partition into one directory, keeping only current rows."""
        folders = self.store.folders(self.name)
        self._merge({folder for key in self._crowded(1) for folder in folders[key]})

    def _append(self, df: DataFrame) -> UpsertResult:
        folders = self.store.folders(self.name)
        self._merge(
            {
                folder
                for key in self._crowded(MAX_FOLDERS)
                for folder in self._newer(folders[key])
            }
        )
        written_paths = self.store.append(
            self.name, df, self.partition, sort_by=self.sort_by
        )
        return UpsertResult(
            self.store.read_folders(self.name, written_paths.values()),
            frozenset(written_paths),
        )

    def _newer(self, folders: Sequence[str]) -> Sequence[str]:
        """Select at least the last two directories for compaction.

        Leading directories larger than all later ones combined are skipped to limit write amplification.
        """
        sizes = [self.store.size(folder) for folder in folders]
        start = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            -2,
        )
        return folders[start:]

    def _merge(self, folders: Collection[str]) -> None:
        if folders:
            merged_df = self.resolve(self.store.read_folders(self.name, folders))
            self.store.append(
                self.name,
                merged_df,
                self.partition,
                replacing=folders,
                sort_by=self.sort_by,
            )

    def _crowded(self, max_folders: int) -> set[str]:
        return {
            key
            for key, folders in self.store.folders(self.name).items()
            if len(folders) > max_folders
        }

    def _current(self, partitions: Collection[str] | None) -> DataFrame:
        """Read current rows, deduplicating only multi-directory partitions, as the rest already have unique keys."""
        selected = set(
            self.store.folders(self.name) if partitions is None else partitions
        )
        uncompacted = selected & self._crowded(1)
        compacted_df = self.store.read(self.name, selected - uncompacted)
        return (
            compacted_df.unionByName(
                self.resolve(self.store.read(self.name, uncompacted))
            )
            if uncompacted
            else compacted_df
        )


class DerivedTable(KeyedTable):
    """A keyed table of computed rows that have no version of their own, so the latest commit takes precedence."""

    def __init__(
        self, store: Store, name: str, partition: Column, keys: Sequence[str]
    ) -> None:
        super().__init__(
            store, name, partition, lambda df: deduplicate_latest(df, keys, REVISION)
        )
        self.keys = keys

    def upsert(self, df: DataFrame) -> UpsertResult:
        """Insert or replace rows, which must have unique keys. Call at most once per transaction."""
        return self._append(
            df.withColumn(REVISION, lit(self.store.revision).cast("long"))
        )

    def beside_previous(self, value: str, previous_alias: str) -> DataFrame:
        """Return each key's current ``value``, its value before the store's last commit, and an ``is_new`` flag."""
        is_prior_revision = col(REVISION) < self.store.revision
        versions_df = self.store.read(self.name)
        return versions_df.groupBy(*self.keys).agg(
            max_by(value, REVISION).alias(value),
            max_by(value, when(is_prior_revision, col(REVISION))).alias(previous_alias),
            (~bool_or(is_prior_revision)).alias("is_new"),
        )
