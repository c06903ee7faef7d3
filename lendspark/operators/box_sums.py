"""Fixed-size aggregate tables that provide every histogram for shallow boosted trees without rescanning the cells.

A node is an axis-aligned *box* of bins. Its residual sum is its label sum minus, for each earlier
leaf, the leaf's value times the weight in the intersection of their boxes. Both terms come from
aggregates that stay constant during training:

- A summed-area table of weights. The entry at a *corner* is the weight of all cells with no bin above
  the corner's. Inclusion-exclusion gives the weight in any box, exactly because weights are integers.
- Label sums grouped by the bins of every combination of three features. A node in the first three
  levels and its split depend on at most three features.
"""

import pickle
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lendspark.workspace import distribute_library

MAX_DEPTH = 3
# 128 MiB if the total weight is below 2 ** 32, and twice that otherwise.
MAX_CORNERS = 32**5
# Each tree looks up the leaves of all previous trees, so one pass per tree is cheaper for larger ensembles.
MAX_TREES = 1_000

# The split predicates that bound a box, each as (feature, threshold, is_above).
Box = Sequence[tuple[int, float, bool]]


def can_use_box_sums(
    cells: DataFrame, width: int, num_trees: int, max_depth: int
) -> bool:
    """Return whether the ensemble and tables are within the size limits and the weight column is integral."""
    *features, _, weight_field = cells.schema
    is_within_limits = (
        max_depth <= MAX_DEPTH
        and num_trees <= MAX_TREES
        and width ** len(features) <= MAX_CORNERS
    )
    return is_within_limits and isinstance(weight_field.dataType, IntegralType)


def summed_layers(cells: DataFrame, width: int) -> DataFrame:
    """Aggregate cells into one table layer per non-empty ``bin`` of the first feature, independent of row order."""
    *features, _, weight_col = cells.columns
    weight_dtype = np.min_scalar_type(cells.agg(F.sum(weight_col)).first()[0])
    axes = range(len(features))
    shape = (1, *[width] * (len(features) - 1))

    def aggregate_layer(layer: pa.Table) -> pa.Table:
        first_bins, *other_bins, means, counts = (
            column.to_numpy() for column in layer.columns
        )
        if not np.isfinite(means).all():
            raise ValueError("every label must be a finite number")
        indices = np.zeros_like(first_bins), *other_bins
        weights = np.zeros(shape, weight_dtype)
        labels = np.zeros(shape)
        np.add.at(weights, indices, counts.astype(weight_dtype))
        np.add.at(labels, indices, counts * means.astype(float))
        for axis in axes:
            weights = weights.cumsum(axis, weight_dtype)
        feature_groups = combinations(axes, min(MAX_DEPTH, len(axes)))
        marginals = {
            group: labels.sum(_get_other_axes(axes, *group), keepdims=True)
            for group in feature_groups
        }
        return pa.table(
            {"bin": [int(first_bins[0])], "sums": [pickle.dumps((weights, marginals))]}
        )

    distribute_library(cells.sparkSession)
    return cells.groupBy(features[0]).applyInArrow(
        aggregate_layer, "bin bigint, sums binary"
    )


class BoxSums:
    """The weight and label tables stacked from ``summed_layers``, plus the predictions subtracted so far."""

    def __init__(self, layers: Iterable[Row], width: int) -> None:
        self.weights, self.labels = _stack_layers(layers, width)
        self.axes = range(self.weights.ndim)
        self.bins = np.arange(width)
        self.top = (width - 1,) * len(self.axes)
        # Amount subtracted from every cell up to each corner. The top corner covers all cells and must stay first.
        self.subtracted = Counter({self.top: 0.0})
        self.strides = np.array(self.weights.strides) // self.weights.itemsize
        # Flat-index offset for lowering a corner to a target bin, indexed by (feature, corner bin, target bin).
        self.moves = np.multiply.outer(
            self.strides, np.minimum(self.bins - self.bins[:, None], 0)
        )

    def subtract(self, box: Box, amount: float) -> None:
        """Subtract ``amount`` from the residual of every row in ``box``."""
        for corner, sign in self._corners(box).items():
            self.subtracted[corner] += sign * amount

    def histograms(self, boxes: Sequence[Box]) -> np.ndarray:
        """Return one histogram per box, each indexed by (feature, weight or residual, bin)."""
        corners = np.array(list(self.subtracted))
        amounts = np.array(list(self.subtracted.values()))
        histograms = []
        for box in boxes:
            overlap_weights = self._shared_weights(box, corners)
            residuals = self._label_sums(box) - np.einsum(
                "c,cfb->fb", amounts, overlap_weights.astype(float)
            )
            histograms.append(np.stack([overlap_weights[0], residuals], axis=1))
        return np.array(histograms)

    def _corners(self, box: Box) -> dict[tuple[int, ...], int]:
        """Return the inclusion-exclusion coefficient of each corner needed to sum over ``box``."""
        signs = {self.top: 1}
        for feature, threshold, is_above in box:
            updated_signs = Counter(signs if is_above else {})
            for corner, sign in signs.items():
                clipped_corner = (
                    *corner[:feature],
                    min(corner[feature], int(threshold)),
                    *corner[feature + 1 :],
                )
                updated_signs[clipped_corner] += -sign if is_above else sign
            signs = {corner: sign for corner, sign in updated_signs.items() if sign}
        return signs

    def _shared_weights(self, box: Box, corners: np.ndarray) -> np.ndarray:
        """Return the weight in the intersection of ``box`` and each corner's region, indexed by (corner, feature, bin)."""
        cumulative = np.zeros((len(corners), len(self.axes), len(self.bins)), np.int64)
        for box_corner, sign in self._corners(box).items():
            clipped_corners = np.minimum(corners, box_corner)
            flat_indices = self.moves[self.axes, clipped_corners]
            flat_indices += (clipped_corners @ self.strides)[:, None, None]
            cumulative += sign * self.weights.take(flat_indices).astype(np.int64)
        return np.diff(cumulative, prepend=0)

    def _label_sums(self, box: Box) -> np.ndarray:
        """Return the label sums within ``box``, indexed by (feature, bin)."""
        sums = np.zeros((len(self.axes), len(self.bins)))
        bin_mask = np.ones(sums.shape, bool)
        for feature, threshold, is_above in box:
            bin_mask[feature] &= (self.bins > int(threshold)) == is_above
        for feature in self.axes:
            required_axes = {feature, *(side[0] for side in box)}
            table = next(
                table
                for group, table in self.labels.items()
                if required_axes.issubset(group)
            )
            for axis in required_axes:
                table = table.compress(bin_mask[axis], axis)
            sums[feature, bin_mask[feature]] = table.sum(
                _get_other_axes(self.axes, feature)
            )
        return sums


def _stack_layers(
    layers: Iterable[Row], width: int
) -> tuple[np.ndarray, dict[tuple[int, ...], np.ndarray]]:
    """Combine layers, in any order, into the summed-area weight table and the label sums for each feature group."""
    weights, labels = None, {}
    for layer in layers:
        layer_weights, marginals = pickle.loads(layer.sums)
        if weights is None:
            weights = np.zeros((width, *layer_weights.shape[1:]), layer_weights.dtype)
            labels = {
                group: np.zeros((width, *marginal.shape[1:]))
                for group, marginal in marginals.items()
            }
        weights[layer.bin] = layer_weights[0]
        for group, marginal in marginals.items():
            labels[group][layer.bin] = marginal[0]
    for i in range(1, width):
        weights[i] += weights[i - 1]
    return weights, {
        group: table if 0 in group else table.sum(0, keepdims=True)
        for group, table in labels.items()
    }


def _get_other_axes(axes: range, *excluded_axes: int) -> tuple[int, ...]:
    return tuple(axis for axis in axes if axis not in excluded_axes)
