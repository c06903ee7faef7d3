"""Tests that the data collected during boosting scales with the number of cells, not the cluster size."""

from unittest.mock import patch

from pyspark import SparkContext

from lendspark.operators import boosting
from lendspark.workspace import configured


def test_partition_count_depends_on_cell_count_not_default_parallelism(spark):
    cells_df = spark.range(1_000).selectExpr(
        "id % 32 AS first", "id div 32 AS second", "sin(id) AS label", "1 AS weight"
    )
    with (
        configured(spark, {boosting.MAX_TASK_CELLS: 800}),
        patch.object(SparkContext, "defaultParallelism", 64),
        patch.object(
            boosting, "_CachedCells", wraps=boosting._CachedCells
        ) as cached_cells_spy,
    ):
        (tree,) = boosting.boost(cells_df, 32, trees=1, learning_rate=1.0, max_depth=3)
    assert (
        cached_cells_spy.call_args.args[0].getNumPartitions(),
        tree.nodes[1].weight,
    ) == (5, 1_000)
