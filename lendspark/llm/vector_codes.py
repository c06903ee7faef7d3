"""Vector compression by product quantisation (Jégou et al., 2011), using exact integer arithmetic.

Each vector is split into subvectors (``parts``), and each subvector is encoded as the index of the nearest
centroid in its codebook (``entries``). Codebooks are trained on all vectors by Lloyd's algorithm with *active
centroids* (Kaukoranta et al., 2000): distances to a centroid that did not move are unchanged. A subvector whose
own centroid did not move therefore compares only the moved centroids against its stored distance, and a full
scan is needed only when its own centroid moved.

Each iteration is a single pass that does not shuffle the vectors. It writes every subvector's assignment and
distance to the shared folder, along with one row of partial sums per task for computing the next codebooks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    arrays_overlap,
    arrow_udf,
    asc_nulls_last,
    col,
    greatest,
    lit,
    posexplode,
    size,
    struct,
)
from pyspark.sql.types import StructType

from lendspark.llm.tables import ROW_COLUMN
from lendspark.workspace import materialize_as_table, distribute_library

STATE = "components array<int>, code binary, distances array<long>, totals array<long>"
# Subvectors per block, chosen so that the distance matrix fits in the per-core CPU cache.
PARTS_AT_ONCE = 1024


@dataclass(frozen=True)
class QuantizationSettings:
    """Each component x is quantised to floor(``scale`` * x). Indexes are one byte, so ``entries`` is at most 256."""

    parts: int = 16
    entries: int = 64
    iterations: int = 2
    scale: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.parts, self.scale) < 1
            or self.iterations < 0
            or not 1 <= self.entries <= 256
        ):
            raise ValueError(
                "parts and scale must be positive, iterations not negative, and entries 1 to 256"
            )


class Assignment(NamedTuple):
    """The index of each subvector's nearest centroid, and the squared distance to it."""

    indexes: np.ndarray
    distances: np.ndarray


@dataclass(frozen=True)
class CompressedVectors:
    """Trained ``codebooks`` indexed by (subvector, centroid, component), and ``codes`` with one row per valid vector.

    Each row has the pass-through columns in the ``row`` struct, a code of one byte per subvector, and its squared error.
    """

    codebooks: np.ndarray
    scale: int
    codes: DataFrame

    def decoded(self, code: str = "code") -> Column:
        """Reconstruct vectors from a code column. Each component is the midpoint of its quantisation interval."""
        centroids = (self.codebooks + 0.5) / self.scale

        def decode(codes: pa.Array) -> pa.Array:
            subvectors = centroids[
                np.arange(len(centroids)), _codes_to_matrix(codes, len(centroids))
            ]
            return _matrix_to_lists(subvectors.reshape(len(codes), -1))

        distribute_library(SparkSession.active())
        return arrow_udf(decode, "array<double>")(code)


def compress_vectors(
    vectors: DataFrame,
    settings: QuantizationSettings = QuantizationSettings(),
    carry: Sequence[str] = ("vec_id",),
) -> CompressedVectors:
    """Train codebooks on all ``vectors`` (vec_id, embedding) and encode each one, passing through the ``carry`` columns.

    Codebooks are initialised from the vectors with the smallest ids, and are smaller if there are too few
    vectors. Distance ties go to the lower index, and the centroid of an empty cluster is left unchanged.

    Vectors that are null or have a null or non-finite component are dropped. Short and empty vectors are
    zero-padded to a common length that splits evenly. Duplicate rows are all counted; rows with the same id
    are ordered by their vectors, and null ids sort last. Other columns are ignored, and empty input gives
    no codes. Raises ``ValueError`` if components are large enough for a squared error to overflow 64 bits.
    """
    distribute_library(vectors.sparkSession)
    embedding = col("embedding")
    # The predicate is null if the vector or any component is null, so those rows are filtered out too.
    valid_vectors = vectors.filter(
        ~arrays_overlap(
            embedding, lit([math.nan, math.inf, -math.inf]).cast("array<float>")
        )
    )
    codebooks = _initialize_codebooks(valid_vectors, settings)
    state = valid_vectors.select(struct(*carry).alias(ROW_COLUMN), embedding)
    moved = None
    for _ in range(settings.iterations):
        assignments = materialize_as_table(
            _assign_to_centroids(state, codebooks, moved, settings.scale)
        )
        prev_codebooks = codebooks
        codebooks = _update_centroids(assignments, codebooks)
        state = assignments.filter(col("code").isNotNull()).drop("totals")
        moved = (prev_codebooks != codebooks).any(axis=2)
    encoded = _assign_to_centroids(state, codebooks, moved, settings.scale).filter(
        col("code").isNotNull()
    )
    error = aggregate(
        "distances", lit(0).cast("long"), lambda acc, distance: acc + distance
    )
    return CompressedVectors(
        codebooks,
        settings.scale,
        materialize_as_table(encoded.select(ROW_COLUMN, "code", error.alias("error"))),
    )


def nearest(parts: np.ndarray, entries: np.ndarray) -> Assignment:
    """Find each subvector's nearest centroid by exhaustive search."""
    max_abs = int(max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)))
    # Matrix multiplication is much faster in float64, and is exact below 2**53.
    dtype = np.float64 if 3 * parts.shape[1] * max_abs**2 < 2**53 else np.int64
    weights = (-2 * entries.T).astype(dtype)
    squared_norms = np.square(entries).sum(axis=1).astype(dtype)
    indexes = np.zeros(len(parts), np.int64)
    for start in range(0, len(parts), PARTS_AT_ONCE):
        scores = parts[start : start + PARTS_AT_ONCE].astype(dtype) @ weights
        scores += squared_norms
        indexes[start : start + PARTS_AT_ONCE] = scores.argmin(axis=1)
    return Assignment(indexes, np.square(parts - entries[indexes]).sum(axis=1))


def reassign(
    parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, before: Assignment
) -> Assignment:
    """Incrementally update the ``before`` assignment for the ``moved`` centroids. The result matches ``nearest``."""
    indexes = before.indexes.astype(np.int64)
    distances = before.distances.copy()
    needs_full_scan = moved[indexes]
    active_centroids = np.flatnonzero(moved)
    if len(active_centroids):
        stable_rows = np.flatnonzero(~needs_full_scan)
        candidates, candidate_distances = nearest(
            parts[stable_rows], entries[active_centroids]
        )
        candidates = active_centroids[candidates]
        is_better = (candidate_distances < distances[stable_rows]) | (
            (candidate_distances == distances[stable_rows])
            & (candidates < indexes[stable_rows])
        )
        indexes[stable_rows[is_better]], distances[stable_rows[is_better]] = (
            candidates[is_better],
            candidate_distances[is_better],
        )
        indexes[needs_full_scan], distances[needs_full_scan] = nearest(
            parts[needs_full_scan], entries
        )
    return Assignment(indexes, distances)


def _initialize_codebooks(
    valid_vectors: DataFrame, settings: QuantizationSettings
) -> np.ndarray:
    magnitude = greatest(array_max("embedding"), -array_min("embedding"))
    max_dim, max_abs = valid_vectors.agg(
        F.max(size("embedding")), F.max(magnitude)
    ).first()
    subvector_dim = max(math.ceil((max_dim or 0) / settings.parts), 1)
    if 2 * ((max_abs or 0) * settings.scale + 1) >= min(
        math.sqrt(2**63 / (subvector_dim * settings.parts)), 2**32
    ):
        raise ValueError(
            f"a component of {max_abs} is too large for exact distances at a scale of {settings.scale}"
        )
    seeds = (
        valid_vectors.orderBy(asc_nulls_last("vec_id"), "embedding")
        .select("embedding")
        .take(settings.entries)
    )
    seed_vectors = pa.array([seed.embedding for seed in seeds], pa.list_(pa.float64()))
    return (
        _to_fixed_point(seed_vectors, subvector_dim * settings.parts, settings.scale)
        .reshape(-1, settings.parts, subvector_dim)
        .swapaxes(0, 1)
    )


def _assign_to_centroids(
    state: DataFrame, codebooks: np.ndarray, moved: np.ndarray | None, scale: int
) -> DataFrame:
    """Return one row of assignments per vector, plus one row per task holding only the per-centroid ``totals``."""
    n_subvectors, n_centroids, subvector_dim = codebooks.shape

    def assign_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_subvectors, n_centroids, subvector_dim + 1), np.int64)
        assigned_batch = None
        for batch in batches:
            assigned_batch = _assign_batch(batch, codebooks, moved, scale, totals)
            yield assigned_batch
        if assigned_batch is not None:
            yield pa.RecordBatch.from_pylist(
                [{"totals": totals.ravel()}], assigned_batch.schema
            )

    return state.mapInArrow(
        assign_partition,
        StructType([state.schema[ROW_COLUMN], *StructType.fromDDL(STATE)]).toNullable(),
    )


def _assign_batch(
    batch: pa.RecordBatch,
    codebooks: np.ndarray,
    moved: np.ndarray | None,
    scale: int,
    totals: np.ndarray,
) -> pa.RecordBatch:
    """Assign a batch and add its per-centroid sums and counts to ``totals`` in place. ``moved`` is None on the first pass."""
    n_subvectors, _, subvector_dim = codebooks.shape
    if moved is None:
        components = _to_fixed_point(
            batch["embedding"], n_subvectors * subvector_dim, scale
        )
    else:
        components = _lists_to_matrix(
            batch["components"], n_subvectors * subvector_dim
        ).astype(np.int64)
    by_subspace = np.ascontiguousarray(
        components.reshape(-1, n_subvectors, subvector_dim).swapaxes(0, 1)
    )
    if moved is None:
        assignments = list(map(nearest, by_subspace, codebooks))
    else:
        prev_assignments = map(
            Assignment,
            _codes_to_matrix(batch["code"], n_subvectors).T,
            _lists_to_matrix(batch["distances"], n_subvectors).T,
        )
        assignments = list(
            map(reassign, by_subspace, codebooks, moved, prev_assignments)
        )
    for sums, subvectors, (indexes, _) in zip(totals, by_subspace, assignments):
        for column, values in zip(sums.T, [*subvectors.T, 1]):
            np.add.at(column, indexes, values)
    indexes, distances = (np.stack(arrays, axis=1) for arrays in zip(*assignments))
    codes = pa.Array.from_buffers(
        pa.binary(n_subvectors),
        len(batch),
        [None, pa.py_buffer(indexes.astype(np.uint8))],
    )
    columns = {
        "components": _matrix_to_lists(components.astype(np.int32)),
        "code": codes.cast(pa.binary()),
    }
    null_totals = pa.nulls(len(batch), pa.list_(pa.int64()))
    return pa.record_batch(
        {
            ROW_COLUMN: batch[ROW_COLUMN],
            **columns,
            "distances": _matrix_to_lists(distances),
            "totals": null_totals,
        }
    )


def _update_centroids(assignments: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Recompute each centroid as the floored mean of its subvectors. Only codebook-sized data is collected to the driver."""
    totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), object)
    partial_sums = assignments.select(posexplode("totals").alias("cell", "value"))
    for flat_index, total in (
        partial_sums.groupBy("cell")
        .agg(F.sum(col("value").cast("decimal(28, 0)")))
        .collect()
    ):
        totals.flat[flat_index] = int(total)
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks).astype(
        np.int64
    )


def _to_fixed_point(vectors: pa.ListArray, length: int, scale: int) -> np.ndarray:
    padded = np.zeros((len(vectors), length), np.int64)
    has_value = np.arange(length) < vectors.value_lengths().to_numpy()[:, None]
    padded[has_value] = np.floor(
        vectors.flatten().to_numpy().astype(np.float64) * scale
    )
    return padded


def _lists_to_matrix(lists: pa.ListArray, length: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, length)


def _codes_to_matrix(codes: pa.Array, length: int) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(-1, length)


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
