"""Tests that split lookahead reduces passes over distributed training cells without changing the trees."""

from unittest.mock import patch

import pytest

from lendspark.operators import boosting
from lendspark.operators.model import TrainingCells, TreeSettings
from lendspark.workspace import configured
from tests.support import jobs_started
from tests.test_boosting import make_noisy_df


@pytest.fixture(scope="module")
def cells(spark):
    return TrainingCells.of(make_noisy_df(spark, 3_000), "next_rate", 32)


def flatten_tree_values(trees):
    nodes = [
        (node_id, *node)
        for tree in trees
        for node_id, node in sorted(tree.nodes.items())
    ]
    return [-1 if value is None else value for node in nodes for value in node]


def test_most_trees_take_one_pass(spark, cells):
    settings = TreeSettings(trees=20)
    with configured(spark, {boosting.MAX_TASK_CELLS: 2_000}), jobs_started(
        spark
    ) as job_ids:
        distributed_trees = cells.grow(settings)
    assert settings.trees < len(job_ids) < 1.5 * settings.trees
    assert flatten_tree_values(distributed_trees) == pytest.approx(
        flatten_tree_values(cells.grow(settings)), rel=1e-9
    )


@pytest.mark.parametrize(("probes", "depth"), [(0, 3), (20, 2), (20, 4)])
def test_mispredicted_splits_do_not_change_trees(spark, cells, probes, depth):
    settings = TreeSettings(trees=7, learning_rate=0.5, max_depth=depth)
    with configured(spark, {boosting.MAX_TASK_CELLS: 2_000}), patch.object(
        boosting, "PROBE_CELLS", probes
    ):
        distributed_trees = cells.grow(settings)
    assert flatten_tree_values(distributed_trees) == pytest.approx(
        flatten_tree_values(cells.grow(settings)), rel=1e-9
    )
