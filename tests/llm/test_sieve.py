"""Test that the Bloom filter has no false negatives at any size, and few false positives."""

import pytest
from pyspark.sql.functions import count_if, xxhash64

from lendspark.llm.sieve import apply_bloom_filter


def make_hashed_df(spark, *range_args):
    return spark.range(*range_args).withColumn("hash", xxhash64("id"))


@pytest.mark.parametrize(
    "max_words, most_strangers", [(2**21, 500), (100, 10_000), (1, 99_000)]
)
def test_no_false_negatives_at_any_filter_size(spark, max_words, most_strangers):
    filtered_df = apply_bloom_filter(
        make_hashed_df(spark, 100_000),
        make_hashed_df(spark, 0, 100_000, 100),
        "hash",
        max_words,
    )
    true_positives, false_positives = filtered_df.agg(
        count_if(filtered_df.id % 100 == 0), count_if(filtered_df.id % 100 != 0)
    ).first()
    assert true_positives == 1_000 and false_positives <= most_strangers


def test_handles_nulls_duplicates_extreme_values_and_empty_key_set(spark):
    values = [None, 0, 0, -1, -(2**63), 2**63 - 1]
    df = spark.createDataFrame(
        [(value, "clash") for value in values], "hash long, _word string"
    )
    assert sorted(
        row.hash for row in apply_bloom_filter(df, df, "hash").collect()
    ) == sorted(values[1:])
    assert apply_bloom_filter(df, make_hashed_df(spark, 0), "hash").collect() == []
