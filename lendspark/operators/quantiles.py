"""Exact quantiles at any scale: count rows per bucket, then per value within the buckets that contain a quantile.

The input is scanned once to build histograms, each holding the distinct values and counts for a chunk of one column.
"""

import pickle
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from lendspark.functions.rolling import so_far
from lendspark.functions.running import running_sum
from lendspark.operators.series import Series
from lendspark.workspace import materialize, distribute_library

# Bucketing drops this many of a double's 52 mantissa bits, which leaves 256 buckets per power of two.
IGNORED_BITS = 44
BATCHES_PER_HISTOGRAM = 25

# Values in ascending order and their counts.
Histogram = tuple[np.ndarray, np.ndarray]


def quantiles(
    values: DataFrame, count: int, band: Callable[[Column], Column]
) -> dict[str, list[float]]:
    """Return the sorted values at which a new band starts, per column. ``values`` must have ``count`` rows of non-null floats.

    ``band`` is a non-decreasing function from a cumulative fraction of the rows to an integer, such as
    ``floor(4 * fraction)`` for the quartiles and the maximum. At most one value per band is collected.
    """
    preceding_count = col("through") - col("count")
    starts_band = band(col("through") / count) > band(preceding_count / count)
    cumulative_count = F.sum("count").over(
        so_far(Window.partitionBy("name").orderBy("range"))
    )
    histograms = materialize(_build_histograms(values))
    buckets = _extract_value_counts(
        histograms, lambda name, *histogram: _count_by_bucket(*histogram)
    ).withColumn("through", cumulative_count)
    boundary_buckets = materialize(
        buckets.filter(starts_band).select(
            "name", "range", preceding_count.alias("below")
        )
    )
    bucket_rows = boundary_buckets.collect()

    def filter_to_boundary_buckets(
        name: str, distinct_values: np.ndarray, counts: np.ndarray
    ) -> Histogram:
        mask = np.isin(
            _to_bucket_id(distinct_values),
            [row.range for row in bucket_rows if row.name == name],
        )
        return distinct_values[mask], counts[mask]

    counts = _extract_value_counts(histograms, filter_to_boundary_buckets).join(
        broadcast(boundary_buckets), ["name", "range"]
    )
    ranked = (
        Series.of(counts, ["name", "below"], ["value"])
        .running(within=running_sum("count"))
        .rows
    )
    band_starts = ranked.withColumn("through", col("below") + col("within")).filter(
        starts_band
    )
    quantile_rows = band_starts.select("name", "value").collect()
    return {
        column: sorted(value for name, value in quantile_rows if name == column)
        for column in values.columns
    }


def _build_histograms(values: DataFrame) -> DataFrame:
    """Build a pickled histogram (``tally``) for each column (``name``) and chunk of rows."""

    def serialize_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in map(
            pa.Table.from_batches, batched(batches, BATCHES_PER_HISTOGRAM)
        ):
            for name in chunk.column_names:
                distinct_values, counts = np.unique(
                    chunk[name].to_numpy(), return_counts=True
                )
                serialized = pickle.dumps(
                    (
                        distinct_values,
                        counts.astype(np.min_scalar_type(counts.max(initial=0))),
                    )
                )
                yield pa.record_batch({"name": [name], "tally": [serialized]})

    distribute_library(values.sparkSession)
    return values.mapInArrow(serialize_histograms, "name string, tally binary")


def _extract_value_counts(
    histograms: DataFrame, transform: Callable[[str, np.ndarray, np.ndarray], Histogram]
) -> DataFrame:
    """Apply ``transform`` to each histogram, then sum ``count`` by column (``name``), bucket (``range``) and ``value``."""

    def explode_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, serialized in zip(batch["name"].to_pylist(), batch["tally"]):
                distinct_values, counts = pickle.loads(serialized.as_py())
                distinct_values, counts = transform(
                    name, distinct_values.astype(float), counts.astype(np.int64)
                )
                names = pa.repeat(name, len(distinct_values))
                yield pa.record_batch(
                    {
                        "name": names,
                        "range": _to_bucket_id(distinct_values),
                        "value": distinct_values,
                        "count": counts,
                    }
                )

    partial_counts = histograms.mapInArrow(
        explode_histograms, "name string, range double, value double, count bigint"
    )
    return partial_counts.groupBy("name", "range", "value").agg(
        F.sum("count").alias("count")
    )


def _count_by_bucket(values: np.ndarray, counts: np.ndarray) -> Histogram:
    bucket_ids, start_indices = np.unique(_to_bucket_id(values), return_index=True)
    return bucket_ids, np.add.reduceat(counts, start_indices)


def _to_bucket_id(values: np.ndarray) -> np.ndarray:
    """Map values to order-preserving bucket ids. About a million buckets cover all doubles."""
    return (values.view(np.int64) >> IGNORED_BITS << IGNORED_BITS).view(float)
