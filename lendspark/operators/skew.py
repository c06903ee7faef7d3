"""Detect groups that are too large for one task, and join on skewed keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    desc,
    element_at,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lendspark.functions.numeric import int_array_literal
from lendspark.workspace import materialize, get_shuffle_partitions

MAX_GROUP_ROWS_KEY = "spark.lendspark.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000
MAX_BROADCAST_BYTES_KEY = "spark.lendspark.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 48


@dataclass(frozen=True)
class GroupSizes:
    """Skew statistics for a table's groups.

    ``pieces`` maps the hash of each oversized key to the number of splits its group needs.
    An oversized group has more than half the rows of an average shuffle partition, so there
    are fewer than two such groups per partition, regardless of table size.
    """

    keys: tuple[str, ...]
    pieces: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> GroupSizes:
        """Count rows per key to find oversized groups. Only key columns are read, so raw input is a cheap proxy."""
        spark = df.sparkSession
        max_rows = int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))
        max_skewed_keys = 2 * get_shuffle_partitions(spark)
        key_counts = df.groupBy(xxhash64(*keys)).count()
        largest_groups = (
            key_counts.filter(col("count") > max_rows)
            .orderBy(desc("count"))
            .take(max_skewed_keys)
        )
        if largest_groups:
            max_rows = max(max_rows, math.ceil(df.count() / max_skewed_keys))
        return cls(
            tuple(keys),
            {
                key: math.ceil(2 * size / max_rows)
                for key, size in largest_groups
                if size > max_rows
            },
        )

    def subdivide(self, df: DataFrame, *extra_keys: str) -> GroupSizes:
        """Measure subgroups by ``extra_keys``. Skips the scan if no group is oversized, since no subgroup can be."""
        keys = (*self.keys, *extra_keys)
        return GroupSizes.measure(df, keys) if self.pieces else GroupSizes(keys)

    def is_oversized(self) -> Column:
        """Return a predicate for rows in oversized groups. Spark pushes it down through aggregations to the scan."""
        return xxhash64(*self.keys).isin(*self.pieces)

    def lookup(
        self,
        facts: DataFrame,
        dimension: DataFrame,
        how: str = "left",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join distinct ``facts`` to a dimension table with few rows per key, salting the skewed keys.

        The salt is a hash of the row, so partitioning is deterministic across task retries.
        """
        join_keys = [*self.keys, *also_on]
        if not self.pieces:
            return facts.join(dimension, join_keys, how)
        salts_by_hash = map_from_arrays(
            int_array_literal(self.pieces, "long"),
            int_array_literal(self.pieces.values(), "long"),
        )
        num_salts = when(
            self.is_oversized(), element_at(salts_by_hash, xxhash64(*self.keys))
        ).otherwise(1)
        salted_facts = facts.withColumn(
            "_salt", pmod(F.hash(*facts.columns), num_salts)
        )
        replicated_dimension = dimension.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted_facts.join(replicated_dimension, [*join_keys, "_salt"], how).drop(
            "_salt"
        )


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a stored or materialized table to check whether it is small enough to broadcast."""
    row_text = concat_ws("", *(col(name).cast("string") for name in df.columns))
    size_bytes = (
        df.agg(F.sum(octet_length(row_text) + ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    return size_bytes <= int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_KEY, str(DEFAULT_MAX_BROADCAST_BYTES)
        )
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose key is in ``keys_df``, using a broadcast join if it is small and a salted join otherwise."""
    keys_df = materialize(keys_df.distinct())
    if fits_broadcast(keys_df):
        return df.join(broadcast(keys_df), keys_df.columns, "left_semi")
    return GroupSizes.measure(df, keys_df.columns).lookup(df, keys_df, "left_semi")


def prefilter_if_broadcastable(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows whose key is not in ``keys_df`` if it can be broadcast. Callers must tolerate unmatched rows."""
    keys_df = materialize(keys_df)
    return (
        df.join(broadcast(keys_df), keys_df.columns, "left_semi")
        if fits_broadcast(keys_df)
        else df
    )
