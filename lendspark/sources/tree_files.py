"""Convert boosted trees to and from MLlib's persistence format, so MLlib can load, apply and save them natively."""

import json
import time
import uuid
from collections.abc import Iterator, Sequence
from typing import Any

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from lendspark.operators.boosting import Node, Tree
from lendspark.sources.filesystem import FileSystem
from lendspark.workspace import new_temp_dir

TREE_SCHEMA = "treeID int, metadata string, weights double"
NODE_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
        leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
    >
"""
MISSING_NODE_VALUE = -1


def to_mllib_model(
    spark: SparkSession, trees: Sequence[Tree], num_features: int, **params: Any
) -> GBTRegressionModel:
    """Build a GBT model from ``trees`` for vectors of size ``num_features``. ``params`` use MLlib's parameter names."""
    model_dir = new_temp_dir(spark)
    spark_version = spark.version

    def build_metadata(
        class_name: str, param_map: dict[str, Any], **extra_fields: int
    ) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                "timestamp": int(time.time() * 1000),
                "sparkVersion": spark_version,
                "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
                "paramMap": {"impurity": "variance", **param_map},
                "defaultParamMap": {},
                **extra_fields,
            }
        )

    model_metadata = build_metadata(
        "GBTRegressionModel", params, numFeatures=num_features, numTrees=len(trees)
    )
    FileSystem(spark, model_dir).create_atomically(
        f"{model_dir}/metadata/part-00000", model_metadata
    )
    tree_rows = [
        (tree_id, build_metadata("DecisionTreeRegressionModel", {}), float(tree.step))
        for tree_id, tree in enumerate(trees)
    ]
    node_rows = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _iter_node_rows(tree)
    ]
    for name, rows, schema in (
        ("treesMetadata", tree_rows, TREE_SCHEMA),
        ("data", node_rows, NODE_SCHEMA),
    ):
        spark.createDataFrame(
            spark.sparkContext.parallelize(rows, 1), schema
        ).write.parquet(f"{model_dir}/{name}")
    return GBTRegressionModel.load(model_dir)


def read_trees(spark: SparkSession, model_dir: str) -> list[Tree]:
    """Read the trees of a ``GBTRegressionModel`` saved in ``model_dir``."""
    tree_rows = spark.read.parquet(f"{model_dir}/treesMetadata").collect()
    node_rows = spark.read.schema(NODE_SCHEMA).parquet(f"{model_dir}/data").collect()
    nodes_by_id = {(tree_id, node.id): node for tree_id, node in node_rows}

    def build_subtree(tree_id: int, node_id: int, heap_index: int) -> dict[int, Node]:
        node = nodes_by_id[tree_id, node_id]
        weight, mean, (feature, thresholds, _) = (
            node.impurityStats[0],
            node.prediction,
            node.split,
        )
        if node.leftChild == MISSING_NODE_VALUE:
            return {heap_index: Node(weight, mean)}
        left = build_subtree(tree_id, node.leftChild, 2 * heap_index)
        right = build_subtree(tree_id, node.rightChild, 2 * heap_index + 1)
        return (
            {heap_index: Node(weight, mean, feature, thresholds[0], node.gain)}
            | left
            | right
        )

    return [
        Tree(tree_weight, build_subtree(tree_id, 0, 1))
        for tree_id, _, tree_weight in sorted(tree_rows)
    ]


def _iter_node_rows(tree: Tree) -> Iterator[tuple]:
    """Yield MLlib node rows, numbered depth-first from 0. Impurity does not affect predictions and is stored as zero."""
    node_ids = {
        heap_index: node_id
        for node_id, heap_index in enumerate(sorted(tree.nodes, key=bin))
    }
    for heap_index, node_id in node_ids.items():
        weight, mean, feature, threshold, gain = tree.nodes[heap_index]
        if feature is None:
            split = (
                float(MISSING_NODE_VALUE),
                MISSING_NODE_VALUE,
                MISSING_NODE_VALUE,
                (MISSING_NODE_VALUE, [], MISSING_NODE_VALUE),
            )
        else:
            split = (
                gain,
                node_ids[2 * heap_index],
                node_ids[2 * heap_index + 1],
                (feature, [threshold], MISSING_NODE_VALUE),
            )
        yield node_id, mean, 0.0, [weight, weight * mean, weight * mean**2], int(
            weight
        ), *split
