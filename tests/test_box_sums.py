"""Tests that trees grown from box-sum tables match those from a full cell scan, without a Spark job per tree."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, length, lit

from lendspark.operators import boosting
from lendspark.operators.box_sums import can_use_box_sums, summed_layers
from lendspark.operators.model import TrainingCells, TreeSettings
from lendspark.workspace import configured, materialize
from tests.support import jobs_started
from tests.test_boosting import make_noisy_df
from tests.test_lookahead import flatten_tree_values


def make_random_cells(spark, num_cells, num_features=5, width=32, weight="1 + id % 3"):
    index_expr = f"(id * 7919 % {width**num_features})"
    bin_exprs = [
        f"int({index_expr} div {width**feature} % {width}) AS bin_{feature}"
        for feature in range(num_features)
    ]
    return spark.range(num_cells).selectExpr(
        *bin_exprs, "sin(id) + cos(bin_0) AS label", f"{weight} AS weight"
    )


def grow_trees_from_tables(spark, grow_fn):
    with (
        configured(spark, {boosting.MAX_SCANNED_CELLS: 0}),
        patch.object(
            boosting, "summed_layers", wraps=summed_layers
        ) as summed_layers_spy,
    ):
        trees = grow_fn()
    assert summed_layers_spy.call_count == 1
    return trees


@pytest.fixture(scope="module")
def training(spark):
    return TrainingCells.of(make_noisy_df(spark, 3_000), "next_rate", 32)


def test_job_count_does_not_scale_with_tree_count_on_large_input(spark):
    num_cells = boosting.DEFAULT_MAX_TASK_CELLS + 1
    job_counts = []
    cells_df = materialize(make_random_cells(spark, num_cells, weight="2"))
    for num_trees in (1, 20):
        with jobs_started(spark) as job_ids:
            trees = boosting.boost(cells_df, 32, num_trees, 0.05, 3)
        assert [tree.nodes[1].weight for tree in trees] == [2 * num_cells] * num_trees
        job_counts.append(len(job_ids))
    assert 0 < job_counts[1] == job_counts[0]


@pytest.mark.parametrize(
    "settings", [TreeSettings(), TreeSettings(20, 0.5, 2), TreeSettings(20, 0.5, 1)]
)
def test_box_sum_trees_match_full_scan(spark, training, settings):
    trees = grow_trees_from_tables(spark, lambda: training.grow(settings))
    assert flatten_tree_values(trees) == pytest.approx(
        flatten_tree_values(training.grow(settings)), rel=1e-9
    )


@pytest.mark.parametrize(
    ("count", "features", "weight"),
    [(1, 2, "1"), (5, 1, "51"), (40, 2, "1 + id"), (900, 4, "3000000000 + id")],
)
def test_matches_full_scan_with_empty_bins_few_features_and_large_weights(
    spark, count, features, weight
):
    cells_df = make_random_cells(spark, count, features, 8, weight)
    trees = grow_trees_from_tables(
        spark, lambda: boosting.boost(cells_df, 8, 1, 0.5, 3)
    )
    assert flatten_tree_values(trees) == pytest.approx(
        flatten_tree_values(boosting.boost(cells_df, 8, 1, 0.5, 3)), rel=1e-9
    )


def test_trees_are_independent_of_row_order(spark):
    cells_df = make_random_cells(spark, 2_000, width=8)
    shuffled_df = cells_df.repartition(5).sortWithinPartitions(desc("label"))
    expected = grow_trees_from_tables(
        spark, lambda: boosting.boost(cells_df, 8, 10, 0.5, 3)
    )
    assert (
        grow_trees_from_tables(
            spark, lambda: boosting.boost(shuffled_df, 8, 10, 0.5, 3)
        )
        == expected
    )


def test_table_size_is_independent_of_cell_count(spark):
    layer_dfs = (
        summed_layers(make_random_cells(spark, num_cells, width=8), 8)
        for num_cells in (300, 30_000)
    )
    small_input_bytes, large_input_bytes = (
        df.agg(F.sum(length("sums"))).first()[0] for df in layer_dfs
    )
    assert small_input_bytes == large_input_bytes


def test_can_use_box_sums_is_false_for_unsupported_inputs(spark):
    cells_df = make_random_cells(spark, 1)
    assert can_use_box_sums(cells_df, 32, 300, 3)
    assert not can_use_box_sums(cells_df, 32, 300, 4)
    assert not can_use_box_sums(cells_df, 33, 300, 3)
    assert not can_use_box_sums(make_random_cells(spark, 1, weight="0.5D"), 32, 300, 3)


@pytest.mark.parametrize("label", [None, float("inf")])
def test_rejects_non_finite_labels(spark, label):
    cells_df = make_random_cells(spark, 3, width=4).withColumn(
        "label", lit(label).cast("float")
    )
    with pytest.raises(Exception, match="every label must be a finite number"):
        grow_trees_from_tables(spark, lambda: boosting.boost(cells_df, 4, 1, 0.5, 3))
