"""Tests that quantiles are exact even though only a small fraction of the values is sorted."""

import math
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import floor

from lendspark.operators.quantiles import quantiles
from lendspark.operators.series import Series
from lendspark.workspace import materialize_as_table, configured
from tests.support import rows_scanned


def test_only_values_near_a_quantile_are_ranked(spark):
    extremes = [-math.inf, -1e300, -5e-324, 5e-324, 1e300, math.inf]
    values = np.sort(
        [*np.random.default_rng(0).normal(size=14_000), *[0.0] * 2_378, *extremes]
    )
    df = spark.createDataFrame(pa.table({"up": values, "down": -values}))
    with patch.object(Series, "of", wraps=Series.of) as series_spy:
        actual = quantiles(df, len(values), lambda fraction: floor(16 * fraction))
    assert actual == {
        "up": sorted({*values[1_023::1_024]}),
        "down": sorted({*np.sort(-values)[1_023::1_024]}),
    }
    assert series_spy.call_args.args[0].count() < len(values) / 10


def test_values_are_counted_across_batches_without_unpivoting(spark, capsys):
    df = spark.range(2_000, numPartitions=2).selectExpr(
        "float(id % 100) AS repeated", "float(-id / 8) AS falling"
    )
    with (
        configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}),
        patch.object(Series, "of", wraps=Series.of) as series_spy,
    ):
        actual = quantiles(df, 2_000, lambda fraction: floor(2 * fraction))
    assert actual == {"repeated": [49, 99], "falling": [-125, 0]}
    series_spy.call_args.args[0].explain()
    assert "Expand" not in capsys.readouterr().out


def test_input_is_scanned_once(spark):
    df = materialize_as_table(
        spark.range(3_000, numPartitions=2).selectExpr(
            "float(id % 3) AS repeated", "float(id) AS rising"
        )
    )
    with rows_scanned(spark) as scan_row_counts:
        actual = quantiles(df, 3_000, lambda fraction: floor(2 * fraction))
    assert actual == {"repeated": [1, 2], "rising": [1_499, 2_999]}
    assert scan_row_counts == [3_000]
