"""Batch scoring of boosted trees, at a per-row cost that does not grow with the number of trees.

A leaf of a shallow tree depends on the bins of only a few features. Leaves that depend on the same
features are summed into one lookup table indexed by those bins, so a prediction takes one lookup per table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

from lendspark.operators.boosting import Tree

# Trees with a leaf that needs a larger lookup table are evaluated individually.
MAX_TABLE_ENTRIES = 2**16


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble over binned features. ``edges`` holds each feature's lower bin edges, excluding the first bin."""

    edges: Sequence[Sequence[float]]
    trees: Sequence[Tree]

    def column(self, feature_cols: Sequence[str]) -> Column:
        """Return a prediction column computed from ``feature_cols``. Each task builds its own lookup tables."""

        def predict(*columns: pa.Array) -> pa.Array:
            return pa.array(
                self.predict(
                    [column.to_numpy(zero_copy_only=False) for column in columns]
                )
            )

        return arrow_udf(predict, "double")(
            *(col(name).cast("double") for name in feature_cols)
        )

    def predict(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Sum the predictions of all trees, given one array of values per feature."""
        bins = np.array(
            [
                _assign_bins(values, edges)
                for values, edges in zip(features, self.edges, strict=True)
            ]
        )
        tables, deep_trees = self._tables_and_deep_trees
        predictions = np.zeros(bins.shape[1])
        for table_features, table in tables.items():
            flat_indices = np.zeros(len(predictions), np.min_scalar_type(table.size))
            for feature in table_features:
                flat_indices = flat_indices * len(table) + bins[feature]
            predictions += table.take(flat_indices)
        for tree in deep_trees:
            predictions += tree.predict(bins)
        return predictions

    @property
    def _width(self) -> int:
        return max(map(len, self.edges)) + 1

    @cached_property
    def _tables_and_deep_trees(
        self,
    ) -> tuple[dict[tuple[int, ...], np.ndarray], list[Tree]]:
        tables, deep_trees, num_bins = {}, [], self._width
        for tree in self.trees:
            leaves = _get_leaf_boxes(tree, 1, {}, num_bins)
            if any(
                num_bins ** len(bin_ranges) > MAX_TABLE_ENTRIES
                for bin_ranges, _ in leaves
            ):
                deep_trees.append(tree)
                continue
            for bin_ranges, value in leaves:
                table_features = tuple(sorted(bin_ranges))
                if table_features not in tables:
                    tables[table_features] = np.zeros([num_bins] * len(table_features))
                tables[table_features][
                    tuple(bin_ranges[feature] for feature in table_features)
                ] += value
        return tables, deep_trees


def _get_leaf_boxes(
    tree: Tree, node_id: int, bin_ranges: dict[int, slice], num_bins: int
) -> list[tuple[dict[int, slice], float]]:
    """Return the per-feature bin ranges and the prediction contribution of each leaf under a node."""
    node = tree.nodes[node_id]
    if node.feature is None:
        return [(bin_ranges, tree.step * node.mean)]
    bins = bin_ranges.get(node.feature, slice(0, num_bins))
    split_bin = int(node.threshold) + 1
    left_bins = slice(bins.start, min(split_bin, bins.stop))
    right_bins = slice(max(split_bin, bins.start), bins.stop)
    return [
        *_get_leaf_boxes(
            tree, 2 * node_id, bin_ranges | {node.feature: left_bins}, num_bins
        ),
        *_get_leaf_boxes(
            tree, 2 * node_id + 1, bin_ranges | {node.feature: right_bins}, num_bins
        ),
    ]


def _assign_bins(values: np.ndarray, edges: Sequence[float]) -> np.ndarray:
    if np.isnan(values).any():
        raise ValueError("a feature to be scored is null or NaN")
    # With a few dozen edges, a branchless comparison against each one is several times faster than a binary search.
    at_or_above_edge = (
        _distinguish_signed_zeros(values)
        >= _distinguish_signed_zeros(np.array(edges, float))[:, None]
    )
    return at_or_above_edge.view(np.uint8).sum(
        axis=0, dtype=np.min_scalar_type(len(edges) + 1)
    )


def _distinguish_signed_zeros(values: np.ndarray) -> np.ndarray:
    """Make -0.0 compare less than 0.0 to match ``Bucketizer``, which bins the training rows."""
    return np.where((values == 0) & np.signbit(values), np.nextafter(0, -1), values)
