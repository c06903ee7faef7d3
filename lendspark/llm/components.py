"""Distributed connected components using hooking and pointer jumping, with local contraction in each task.

Each edge points from its larger node to its smaller node, the *parent*, and is bucketed by the hash of
the larger node. In each iteration, a bucket looks up the parents of its parents and contracts the combined
edges into stars. Edges are never grouped by parent, and each bucket looks up a parent only once, which avoids
skew: even a component with a third of all nodes stays spread across all buckets. The edge count never grows.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, least, lit, pmod, xxhash64

from lendspark.workspace import (
    materialize_as_table,
    distribute_library,
    get_shuffle_partitions,
)

EDGES_PER_BUCKET = 2**20


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root node in ``links`` (doc_id, other_id) to its root, the smallest node in its component.

    Returns doc_id and component_id. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    distribute_library(links.sparkSession)
    endpoint_cols = greatest("doc_id", "other_id").alias("node"), least(
        "doc_id", "other_id"
    ).alias("parent")
    edges = materialize_as_table(
        links.filter(col("doc_id") != col("other_id")).select(*endpoint_cols).distinct()
    )
    num_partitions = get_shuffle_partitions(links.sparkSession)
    num_buckets = num_partitions * max(
        1, math.ceil(edges.count() / EDGES_PER_BUCKET / num_partitions)
    )
    bucket_col = pmod(xxhash64("node"), lit(num_buckets)).cast("int").alias("bucket")
    while True:
        local_edges = edges.select(
            bucket_col, "node", "parent", lit(True).alias("is_own")
        )
        lookup_keys = local_edges.select(
            "bucket", col("parent").alias("node")
        ).distinct()
        parent_edges = lookup_keys.join(
            edges.groupBy("node").agg(F.min("parent").alias("parent")), "node"
        )
        combined_edges = local_edges.unionByName(
            parent_edges.withColumn("is_own", lit(False))
        ).repartitionById(num_partitions, "bucket")
        edges = materialize_as_table(
            combined_edges.groupBy("bucket").applyInArrow(
                _contract_edges, "node long, parent long, changed boolean"
            )
        )
        if not edges.agg(bool_or("changed")).first()[0]:
            return edges.select("node", "parent").toDF("doc_id", "component_id")


def _contract_edges(links: pa.Table) -> pa.Table:
    """Contract one bucket's edges into stars, setting ``changed`` on every row if the input was not already stars."""
    node_ids, endpoint_indices = np.unique(
        np.concatenate([links["node"], links["parent"]]), return_inverse=True
    )
    (node_indices, parent_indices), is_local = (
        np.split(endpoint_indices, 2),
        links["is_own"].to_numpy(),
    )
    roots = _find_component_roots(len(node_ids), node_indices, parent_indices)
    # Skip nodes whose edges came only from the parent lookup; they stay connected through their own bucket.
    output_mask = roots != np.arange(len(node_ids))
    output_mask[node_indices[~is_local]] = False
    output_mask[node_indices[is_local]] = True
    changed = np.full(len(node_ids), (roots[node_indices] != parent_indices).any())
    return pa.table(
        {"node": node_ids, "parent": node_ids[roots], "changed": changed}
    ).filter(output_mask)


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for nodes 0 to ``num_nodes`` - 1, using hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots
