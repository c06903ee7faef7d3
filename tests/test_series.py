"""Tests that skewed groups are split across partitions without changing results."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import coalesce, lag, lit, spark_partition_id

from lendspark.functions.numeric import MAX_LONG
from lendspark.functions.rolling import forward_fill
from lendspark.functions.running import (
    running_count,
    running_last,
    running_max,
    running_product,
    exclusive_running_sum,
)
from lendspark.operators.series import Series, descending_key, number_rows
from lendspark.operators.skew import GroupSizes, semi_join
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture
def skewed(spark):
    """Return two large groups (one with a null key) and many small ones, with long runs of null values."""
    rng = random.Random(1)
    group_sizes = {"hot": 400, None: 150, **{f"key-{i}": 3 for i in range(50)}}
    rows = [
        (
            key,
            step,
            None if 40 < step < 260 or rng.random() < 0.3 else rng.uniform(0.5, 1.5),
        )
        for key, size in group_sizes.items()
        for step in range(size)
    ]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "key string, step int, value double")


def test_only_large_groups_are_flagged_as_oversized(skewed):
    group_sizes = GroupSizes.measure(skewed, ["key"])
    assert {row.key for row in skewed.filter(group_sizes.is_oversized()).collect()} == {
        "hot",
        None,
    }
    assert not group_sizes.subdivide(skewed, "step").pieces


def test_running_aggregates_match_plain_window(skewed):
    aggregates = {
        "count": running_count(),
        "last": running_last("value"),
        "max": running_max("value"),
        "product": running_product(coalesce("value", lit(-1.0))),
        "before": exclusive_running_sum("step"),
    }
    window = Window.partitionBy("key").orderBy("step")
    expected_df = skewed.withColumns(
        {name: agg.along(window) for name, agg in aggregates.items()}
    )
    assert_same_rows(
        Series.of(skewed, ["key"], ["step"]).running(**aggregates).rows.collect(),
        expected_df.collect(),
    )


@pytest.mark.parametrize("lookback", [1, 10, 75])
def test_lag_crosses_blocks_shorter_or_longer_than_lookback(skewed, lookback):
    def with_lag(df, window):
        return df.withColumn("earlier", lag("value", lookback).over(window))

    window = Window.partitionBy("key").orderBy("step")
    expected_df = with_lag(
        skewed.withColumn("value", forward_fill("value", window)), window
    )
    actual_df = (
        Series.of(skewed, ["key"], ["step"])
        .trailing(lookback, with_lag, fill="value")
        .rows
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.parametrize(
    "compute",
    [
        lambda series: series.running(result=running_count()),
        lambda series: series.trailing(
            1, lambda df, window: df.withColumn("result", lag("step").over(window))
        ),
    ],
    ids=["running", "trailing"],
)
def test_skewed_group_is_spread_across_partitions(skewed, compute):
    rows = (
        compute(Series.of(skewed, ["key"], ["step"]))
        .rows.withColumn("task", spark_partition_id())
        .collect()
    )
    assert (
        max(Counter(row.task for row in rows if row.key == "hot").values()) <= 400 / 8
    )


def test_global_row_numbers_are_consecutive(spark):
    numbered_df = number_rows(spark.range(500), [], [descending_key("id")], "place")
    assert {row.id: row.place for row in numbered_df.collect()} == {
        i: 500 - i for i in range(500)
    }


def test_exclusive_running_sum_saturates_at_max_long(spark):
    increment = MAX_LONG // 40
    result_df = (
        Series.of(spark.range(100), [], ["id"])
        .running(before=exclusive_running_sum(lit(increment)))
        .rows
    )
    assert dict(result_df.collect()) == {
        i: min(i * increment, MAX_LONG) for i in range(100)
    }


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_lookup_matches_plain_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [("hot", "a"), ("key-1", "b"), (None, "c"), ("absent", "d")],
        "key string, name string",
    )
    salted_df = GroupSizes.measure(skewed, ["key"]).lookup(skewed, lookup_df, how)
    assert_same_rows(salted_df.collect(), skewed.join(lookup_df, "key", how).collect())


def test_semi_join_works_without_broadcast(spark, skewed):
    matched_df = semi_join(
        skewed, spark.createDataFrame([("hot",), ("hot",), ("key-1",)], "key string")
    )
    assert Counter(row.key for row in matched_df.collect()) == {"hot": 400, "key-1": 3}
