"""Test incremental codebook training against a full-scan Lloyd's algorithm in pure Python integer arithmetic."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from lendspark.llm import queries, vector_codes
from lendspark.llm.queries_sql import VECTOR_CODES
from lendspark.llm.vector_codes import (
    QuantizationSettings,
    compress_vectors,
    nearest,
    reassign,
)
from lendspark.workspace import configured
from tests.llm.support import assert_equals_sql, stored, table
from tests.support import LARGE_DATA_CONF

VECTOR_SCHEMA = {
    "vec_id": pa.int64(),
    "embedding": pa.list_(pa.float32()),
    "label": pa.int32(),
}


def reference_nearest_centroid(subvector, centroids):
    return min(
        (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), index)
        for index, centroid in enumerate(centroids)
    )


def reference_query(rows):
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    subvector_dim = math.ceil(max(len(row[1]) for row in valid_rows) / 16)
    int_vectors = [
        [math.floor(256 * x) for x in row[1]] + [0] * 16 * subvector_dim
        for row in valid_rows
    ]
    codebooks, assignments = [], []
    for start in range(0, 16 * subvector_dim, subvector_dim):
        subvectors = [vector[start : start + subvector_dim] for vector in int_vectors]
        centroids = subvectors[:64]
        for _ in range(2):
            indexes = [
                reference_nearest_centroid(subvector, centroids)[1]
                for subvector in subvectors
            ]
            for index in set(indexes):
                members = [
                    subvector
                    for subvector, assigned in zip(subvectors, indexes)
                    if assigned == index
                ]
                centroids[index] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        codebooks += [value for centroid in centroids for value in centroid]
        assignments.append(
            [
                reference_nearest_centroid(subvector, centroids)
                for subvector in subvectors
            ]
        )
    encoded = [
        (bytes(index for _, index in matches).hex(), sum(error for error, _ in matches))
        for matches in zip(*assignments)
    ]
    error_by_label = Counter()
    for row, (_, error) in zip(valid_rows, encoded):
        error_by_label[row[2]] += error
    digest = hashlib.sha256(",".join(map(str, codebooks)).encode()).hexdigest()
    return Counter(
        (row[0], *result, error_by_label[row[2]], digest)
        for row, result in zip(valid_rows, encoded)
    )


def small_points_strategy(count):
    return arrays(np.int64, (count, 2), elements=st.integers(-2, 2))


@settings(deadline=None, max_examples=300)
@given(
    small_points_strategy(12),
    small_points_strategy(5),
    small_points_strategy(5),
    arrays(bool, 5),
    st.sampled_from([0, 2**29]),
)
def test_reassign_matches_full_scan_with_ties_and_large_values(
    subvectors, old_centroids, replacements, replace_mask, offset
):
    subvectors, old_centroids, new_centroids = (
        subvectors + offset,
        old_centroids + offset,
        np.where(replace_mask[:, None], replacements, old_centroids) + offset,
    )
    indexes, distances = reassign(
        subvectors,
        new_centroids,
        (old_centroids != new_centroids).any(axis=1),
        nearest(subvectors, old_centroids),
    )
    assert list(zip(distances, indexes)) == [
        reference_nearest_centroid(subvector, new_centroids.tolist())
        for subvector in subvectors.tolist()
    ]


def test_subvectors_of_unchanged_centroids_scan_only_moved_centroids(monkeypatch):
    subvectors = np.arange(100)[:, None]
    old_centroids = np.arange(5, 100, 10)[:, None]
    old_assignments = nearest(subvectors, old_centroids)
    moved_mask = np.arange(10) == 3
    scan_sizes = []
    monkeypatch.setattr(
        vector_codes,
        "nearest",
        lambda *args: scan_sizes.append(tuple(map(len, args))) or nearest(*args),
    )
    reassign(
        subvectors, old_centroids + moved_mask[:, None], moved_mask, old_assignments
    )
    assert scan_sizes == [(90, 1), (10, 10)]


@pytest.mark.parametrize("count", [5, 150], ids=["fewer than the entries", "more"])
def test_query_matches_reference_on_edge_case_rows(spark, tmp_path, count):
    rng = random.Random(count)
    rows = [
        (-n, [rng.randrange(-6, 6) / 512 for _ in range(32)], n % 3 or None)
        for n in range(count)
    ]
    rows += [
        (-1_000 - n, [value] + [0.0] * 31, 1)
        for n, value in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    rows += [
        rows[0],
        (0, [1.0] * 32, 1),
        (None, [-1.0] * 32, 2),
        (7, None, 1),
        (8, [], 1),
        (9, [0.5] * 3, None),
    ]
    table(spark, rows, VECTOR_SCHEMA).repartition(3).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    with configured(
        spark, {**LARGE_DATA_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    ):
        assert Counter(
            map(tuple, queries.vector_codes(spark, str(tmp_path)).collect())
        ) == reference_query(rows)


def test_decoded_vectors_approximate_originals(spark):
    centres = [[0.5, -0.5, 0.25, 0.0], [-0.75, 0.5, 0.0, 1.0]]
    rows = [(n, [x + n / 1_000 for x in centres[n % 2]], None) for n in range(20)]
    compressed = compress_vectors(
        table(spark, rows, VECTOR_SCHEMA), QuantizationSettings(parts=2, entries=2)
    )
    for vec_id, decoded in compressed.codes.select(
        "row.vec_id", compressed.decoded()
    ).collect():
        assert decoded == pytest.approx(rows[vec_id][1], abs=0.02)


def test_empty_or_null_input_returns_no_codes_and_oversized_components_raise(spark):
    for rows in ([], [(1, None, None)]):
        assert compress_vectors(table(spark, rows, VECTOR_SCHEMA)).codes.collect() == []
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(table(spark, [(1, [1e30] * 16, None)], VECTOR_SCHEMA))


def test_query_matches_reference(spark, small_data):
    rows = [
        tuple(row[name] for name in VECTOR_SCHEMA)
        for row in stored(small_data, "embeddings")
    ]
    assert Counter(
        map(tuple, queries.vector_codes(spark, small_data).collect())
    ) == reference_query(rows)


def test_query_matches_sql(spark, large_data):
    assert_equals_sql(
        queries.vector_codes(spark, large_data), large_data, "embeddings", VECTOR_CODES
    )
