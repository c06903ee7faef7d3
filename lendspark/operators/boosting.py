"""Histogram-based gradient boosting with squared-error loss over weighted cells of binned features.

A node's best split is found from its *histogram*: the total weight and residual in each bin of
each feature. Cells stay on the executors as arrays, and a shuffle-free pass sums the per-task
histograms. Most trees need one pass for their first three levels and one for each additional
level. If the cells fit in a single task, no cross-task aggregation is needed, so that task runs
the whole training loop locally.

Shallow trees on many cells need no per-tree pass. The cells are aggregated once into fixed-size
tables (``box_sums``), and every histogram is computed from those.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import xxhash64

from lendspark.operators.box_sums import BoxSums, can_use_box_sums, summed_layers
from lendspark.operators.pair_tables import PairTables, sample_cells, compute_pair_sums
from lendspark.workspace import distribute_library

MAX_SCANNED_CELLS = "spark.lendspark.maxScannedCells"
# Up to this size, scanning the cells for every tree is faster than building and querying the box-sum tables.
DEFAULT_MAX_SCANNED_CELLS = 500_000
MAX_TASK_CELLS = "spark.lendspark.maxTaskCells"
# About 40 MB of arrays. Below this size, the startup overhead of a job per tree exceeds its run time.
DEFAULT_MAX_TASK_CELLS = 2_000_000
# Every task sends its histograms to the driver, so only add tasks for idle cores while each stays at least this full.
LEAST_TASK_FILL = 0.25
# Sized so that a block's arrays fit in the CPU cache.
BLOCK_CELLS = 50_000
TREES_PER_CACHE = 5
TREES_PER_CHECKPOINT = 50
# Gains within this ratio of the best differ only by rounding error; the first tied split is chosen.
EQUAL_GAIN = 1 - 1e-10
FORESEEN_LEVELS = 2
PROBE_CELLS = 100_000
# Larger pair tables cost more to transfer than the passes they save.
MAX_PAIR_ENTRIES = 2**16

Result = TypeVar("Result")


class SplitSide(NamedTuple):
    """A predicate that selects the cells on one side of a split."""

    feature: int
    threshold: float
    is_above: bool


class Node(NamedTuple):
    """A tree node's weight and mean residual. Internal nodes also hold their split and its variance reduction."""

    weight: float
    mean: float
    feature: int | None = None
    threshold: float = 0.0
    gain: float = 0.0


class Tree(NamedTuple):
    """A regression tree that predicts ``step`` times the leaf mean. Node 1 is the root; node n has children 2n and 2n + 1."""

    step: float
    nodes: dict[int, Node]

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Return the tree's contribution for each cell, given one row of bins per feature."""
        index_type = np.min_scalar_type(len(self.nodes)).type
        node_indices = {node_id: index_type(i) for i, node_id in enumerate(self.nodes)}

        def find_leaves(node_id: int) -> np.ndarray:
            node = self.nodes[node_id]
            if node.feature is None:
                return node_indices[node_id]
            is_above = bins[node.feature] > int(node.threshold)
            return ~is_above * find_leaves(2 * node_id) + is_above * find_leaves(
                2 * node_id + 1
            )

        return np.take(
            [self.step * node.mean for node in self.nodes.values()], find_leaves(1)
        )


class Block(NamedTuple):
    """A batch of cells, stored as one row of ``bins`` per feature plus per-cell ``sums``.

    Sums are complex so that one addition accumulates both the weight (real) and the weighted residual (imaginary).
    """

    bins: np.ndarray
    sums: np.ndarray

    def after(self, trees: Sequence[Tree]) -> Block:
        """Return the block with the predictions of ``trees`` subtracted from its residuals."""
        if not trees:
            return self
        sums = self.sums.copy()
        sums.imag -= sums.real * sum(tree.predict(self.bins) for tree in trees)
        return Block(self.bins, sums)

    def histogram(self, path: Sequence[SplitSide], width: int) -> np.ndarray:
        """Return the histogram of the node at ``path``, indexed by (feature, weight or residual, bin)."""
        # An unpickled array has its own copy of the dtype, which makes ``np.add.at`` take a much slower code path.
        bins, sums = self.bins, self.sums.view(complex)
        if path:
            masks = [
                (bins[side.feature] > int(side.threshold)) == side.is_above
                for side in path
            ]
            cell_indices = np.flatnonzero(np.logical_and.reduce(masks))
            bins, sums = bins.take(cell_indices, axis=1), sums.take(cell_indices)
        totals = np.empty((len(bins), width), complex)
        # Process features in pairs: the marginals of one 2D table give both histograms.
        for first in range(0, len(bins), 2):
            second = min(first + 1, len(bins) - 1)
            table = np.zeros((width, width), complex)
            flat_indices = (
                bins[first].astype(np.min_scalar_type(table.size)) * width
                + bins[second]
            )
            np.add.at(table.reshape(-1), flat_indices.astype(np.intp), sums)
            totals[first], totals[second] = table.sum(axis=1), table.sum(axis=0)
        return np.stack([totals.real, totals.imag], axis=1)


# Takes the trees fitted so far and paths to nodes of the next tree; returns those nodes' histograms over all cells.
SplitStatsFn = Callable[[Sequence[Tree], Sequence[Sequence[SplitSide]]], np.ndarray]


def boost(
    cells: DataFrame, bins: int, trees: int, learning_rate: float, max_depth: int
) -> list[Tree]:
    """Fit boosted trees on materialized, distinct cells with one bin column per feature, then the label, then the weight.

    Bin indices must be in ``[0, bins)``. As in MLlib, the first tree fits the label without shrinkage.
    """
    spark = cells.sparkSession
    features = cells.columns[:-2]
    count = cells.count()

    def fit_trees(histogram_fn: SplitStatsFn) -> list[Tree]:
        ensemble: list[Tree] = []
        for _ in range(trees):
            ensemble.append(
                Tree(
                    learning_rate if ensemble else 1.0,
                    _grow_tree_nodes(histogram_fn, ensemble, max_depth),
                )
            )
        return ensemble

    exceeds_scan_limit = count > int(
        spark.conf.get(MAX_SCANNED_CELLS, str(DEFAULT_MAX_SCANNED_CELLS))
    )
    if exceeds_scan_limit and can_use_box_sums(cells, bins, trees, max_depth):
        layers = summed_layers(cells, bins).repartition(1).rdd
        return layers.mapPartitions(
            lambda partition: fit_trees(_AggregatedCells(partition, bins).measure)
        ).collect()

    num_tasks = _choose_task_count(spark, count)
    # Hash order is independent of the input order. It also scatters each bin's cells, so additions don't stall on one bin.
    sorted_cells = cells.repartition(num_tasks, *features).sortWithinPartitions(
        xxhash64(*features), *features
    )
    blocks = _build_block_rdd(sorted_cells, bins)
    if num_tasks == 1:
        return blocks.mapPartitions(
            lambda partition: fit_trees(_PartitionCells(partition, bins).measure)
        ).collect()
    cached = _CachedCells(blocks, bins)
    try:
        use_speculation = (
            max_depth > 1
            and 0 < math.comb(len(features), 2) * bins**2 <= MAX_PAIR_ENTRIES
        )
        return fit_trees(
            _SpeculativeHistogramBuilder(cached, count, max_depth).measure
            if use_speculation
            else cached.measure
        )
    finally:
        cached.blocks.unpersist()


def compute_squared_errors(
    cells: DataFrame, bins: int, trees: Sequence[Tree]
) -> list[float]:
    """Compute the weighted sum of squared errors after each tree in one pass. ``cells`` has the same schema as in ``boost``."""

    def compute_block_errors(block: Block) -> np.ndarray:
        weights = block.sums.real.copy()
        residuals = block.sums.imag / block.sums.real
        errors = np.empty(len(trees))
        for i, tree in enumerate(trees):
            residuals -= tree.predict(block.bins)
            errors[i] = np.einsum("i,i,i", weights, residuals, residuals)
        return errors

    return (
        _build_block_rdd(cells, bins)
        .map(compute_block_errors)
        .fold(np.zeros(len(trees)), np.add)
        .tolist()
    )


class _AggregatedCells:
    """Computes histograms from box-sum tables aggregated over all cells."""

    def __init__(self, layers: Iterable[Row], width: int) -> None:
        self.sums = BoxSums(layers, width)
        self.applied = 0

    def measure(
        self, trees: Sequence[Tree], paths: Sequence[Sequence[SplitSide]]
    ) -> np.ndarray:
        for step, nodes in trees[self.applied :]:
            for node_id, node in nodes.items():
                if node.feature is None:
                    self.sums.subtract(_path(nodes, node_id), step * node.mean)
        self.applied = len(trees)
        return self.sums.histograms(paths)


class _PartitionCells:
    """Computes histograms from the blocks of a single partition."""

    def __init__(self, blocks: Iterable[Block], width: int) -> None:
        self.blocks = list(blocks)
        self.width = width
        self.applied = 0

    def measure(
        self, trees: Sequence[Tree], paths: Sequence[Sequence[SplitSide]]
    ) -> np.ndarray:
        total = 0
        for i, block in enumerate(self.blocks):
            self.blocks[i] = updated_block = block.after(trees[self.applied :])
            total = total + np.array(
                [updated_block.histogram(path, self.width) for path in paths]
            )
        self.applied = len(trees)
        return total


class _CachedCells:
    """Computes histograms from a cached RDD of blocks. Cached residuals lag by a few trees, which each pass applies."""

    def __init__(self, blocks: RDD, width: int) -> None:
        self.blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self.width = width
        self.applied = 0

    def measure(
        self, trees: Sequence[Tree], paths: Sequence[Sequence[SplitSide]]
    ) -> np.ndarray:
        width = self.width
        return sum(
            self.each_task(
                trees, lambda blocks: _PartitionCells(blocks, width).measure([], paths)
            )
        )

    def measure_with_pairs(
        self, trees: Sequence[Tree], paths: Sequence[Sequence[SplitSide]]
    ) -> list[np.ndarray]:
        """Compute the histograms and the pair-table residuals in a single pass."""
        width = self.width

        def aggregate_partition(blocks: list[Block]) -> tuple[np.ndarray, np.ndarray]:
            residuals = sum(
                compute_pair_sums(block.bins, block.sums.imag, width)
                for block in blocks
            )
            max_float = np.finfo(np.float32).max
            return _PartitionCells(blocks, width).measure([], paths), residuals.clip(
                -max_float, max_float
            ).astype(np.float32)

        return [
            np.sum(partials, axis=0, dtype=float)
            for partials in zip(*self.each_task(trees, aggregate_partition))
        ]

    def pair_tables(self, sample_fraction: float) -> PairTables:
        """Build the initial pair tables, before any tree is applied."""
        width = self.width

        def aggregate_partition(blocks: list[Block]) -> tuple[np.ndarray, ...]:
            bins, sums = (np.concatenate(arrays, axis=-1) for arrays in zip(*blocks))
            tables = (
                compute_pair_sums(bins, values, width)
                for values in (sums.real, sums.imag)
            )
            return *tables, *sample_cells(bins, sums.real, sample_fraction)

        weights, residuals, samples, sample_weights = zip(
            *self.each_task([], aggregate_partition)
        )
        return PairTables(
            sum(weights), sum(residuals), np.hstack(samples), np.hstack(sample_weights)
        )

    def each_task(
        self, trees: Sequence[Tree], func: Callable[[list[Block]], Result]
    ) -> list[Result]:
        """In one pass, update the residuals for ``trees`` and collect the result of ``func`` on each non-empty partition."""
        previous_rdd = self.blocks
        pending_trees = trees[self.applied :]
        if len(pending_trees) < TREES_PER_CACHE:
            return self._collect(pending_trees, func)
        self.blocks = previous_rdd.map(
            lambda block: block.after(pending_trees)
        ).persist(StorageLevel.MEMORY_AND_DISK)
        self.applied = len(trees)
        if self.applied % TREES_PER_CHECKPOINT == 0:
            self.blocks.checkpoint()
        try:
            return self._collect([], func)
        finally:
            previous_rdd.unpersist()

    def _collect(
        self, pending_trees: Sequence[Tree], func: Callable[[list[Block]], Result]
    ) -> list[Result]:
        def process_partition(blocks: Iterable[Block]) -> list[Result]:
            # Workers run garbage collection after every task, and scanning imported modules would take longer than the task.
            gc.freeze()
            updated_blocks = [block.after(pending_trees) for block in blocks]
            return [func(updated_blocks)] if updated_blocks else []

        return self.blocks.mapPartitions(process_partition).collect()


class _SpeculativeHistogramBuilder:
    """Computes the root histogram and, in the same pass, those of deeper nodes predicted from estimated residuals.

    Every split and leaf still comes from exact histograms over all cells. A misprediction only costs
    the pass that a correct prediction would have saved, and that pass refreshes the estimate.
    """

    def __init__(self, cells: _CachedCells, count: int, max_depth: int) -> None:
        self.cells = cells
        self.levels = min(max_depth - 1, FORESEEN_LEVELS)
        self.estimate = cells.pair_tables(PROBE_CELLS / count)
        self.exact_after = 0
        self.measured: dict[tuple[SplitSide, ...], np.ndarray] = {}

    def measure(
        self, trees: Sequence[Tree], paths: Sequence[tuple[SplitSide, ...]]
    ) -> np.ndarray:
        depth = len(paths[0])
        if depth == 0:
            if trees:
                self.estimate.subtract(trees[-1].predict(self.estimate.probes))
            predicted_paths = self._likely_paths()
            self.measured = dict(
                zip(predicted_paths, self.cells.measure(trees, predicted_paths))
            )
        elif missing_paths := [path for path in paths if path not in self.measured]:
            if depth <= self.levels and len(trees) > self.exact_after + 1:
                histograms, self.estimate.residuals = self.cells.measure_with_pairs(
                    trees, missing_paths
                )
                self.exact_after = len(trees)
            else:
                histograms = self.cells.measure(trees, missing_paths)
            self.measured.update(zip(missing_paths, histograms))
        return np.array([self.measured[path] for path in paths])

    def _likely_paths(self) -> list[tuple[SplitSide, ...]]:
        def estimate_histograms(
            trees: Sequence[Tree], paths: Sequence[Sequence[SplitSide]]
        ) -> np.ndarray:
            return np.array(
                [self.estimate.histogram(*(path[0] if path else ())) for path in paths]
            )

        nodes = _grow_tree_nodes(estimate_histograms, [], self.levels)
        parent_ids = [
            node_id for node_id, node in nodes.items() if node.feature is not None
        ]
        return [
            (),
            *(
                _path(nodes, _get_smaller_child(nodes, node_id))
                for node_id in parent_ids
            ),
        ]


def _choose_task_count(spark: SparkSession, cells: int) -> int:
    full_tasks = cells / int(
        spark.conf.get(MAX_TASK_CELLS, str(DEFAULT_MAX_TASK_CELLS))
    )
    if full_tasks <= 1:
        return 1
    cores = spark.sparkContext.defaultParallelism
    return min(
        cores * math.ceil(full_tasks / cores), math.floor(full_tasks / LEAST_TASK_FILL)
    )


def _build_block_rdd(cells: DataFrame, width: int) -> RDD:
    distribute_library(cells.sparkSession)
    serialized_df = cells.mapInArrow(
        lambda batches: _serialize_blocks(batches, width), "block binary"
    )
    return serialized_df.rdd.map(lambda row: pickle.loads(row.block))


def _serialize_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    if not (batch_list := list(batches)):
        return
    cells = pa.Table.from_batches(batch_list)
    for start in range(0, len(cells), BLOCK_CELLS):
        *bins, labels, counts = (
            column.to_numpy() for column in cells.slice(start, BLOCK_CELLS).columns
        )
        if not np.isfinite(labels).all():
            raise ValueError("every label must be a finite number")
        block = Block(
            np.array(bins, np.min_scalar_type(width)),
            counts * (1 + 1j * labels.astype(float)),
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _grow_tree_nodes(
    histogram_fn: SplitStatsFn, previous_trees: Sequence[Tree], max_depth: int
) -> dict[int, Node]:
    """Grow one tree level by level. Only the smaller child's histogram is computed; its sibling's is found by subtraction."""
    (root_histogram,) = histogram_fn(previous_trees, [()])
    nodes, frontier = {1: _make_leaf(root_histogram[0])}, {1: root_histogram}
    for depth in range(1, max_depth + 1):
        smaller_children = []
        for node_id, histogram in frontier.items():
            if split := _find_best_split(histogram, root_histogram):
                feature, threshold, gain = split
                left, right = map(
                    _make_leaf,
                    np.split(histogram[feature], [int(threshold) + 1], axis=1),
                )
                nodes[node_id] = nodes[node_id]._replace(
                    feature=feature, threshold=threshold, gain=gain
                )
                nodes[2 * node_id], nodes[2 * node_id + 1] = left, right
                smaller_children.append(_get_smaller_child(nodes, node_id))
        if depth == max_depth or not smaller_children:
            break
        computed = dict(
            zip(
                smaller_children,
                histogram_fn(
                    previous_trees, [_path(nodes, child) for child in smaller_children]
                ),
            )
        )
        frontier = computed | {
            child ^ 1: frontier[child // 2] - histogram
            for child, histogram in computed.items()
        }
    return nodes


def _get_smaller_child(nodes: dict[int, Node], node_id: int) -> int:
    return 2 * node_id + (nodes[2 * node_id + 1].weight < nodes[2 * node_id].weight)


def _path(nodes: dict[int, Node], node_id: int) -> tuple[SplitSide, ...]:
    if node_id == 1:
        return ()
    parent = nodes[node_id // 2]
    return *_path(nodes, node_id // 2), SplitSide(
        parent.feature, parent.threshold, node_id % 2 == 1
    )


def _make_leaf(sums: np.ndarray) -> Node:
    weight, residual = sums[:, sums[0] > 0].sum(axis=1).tolist()
    return Node(weight, residual / weight)


def _find_best_split(
    histogram: np.ndarray, root_histogram: np.ndarray
) -> tuple[int, float, float] | None:
    """Return the feature, threshold and gain of a node's best split, or None if no split has a positive gain."""
    cumulative = np.where(histogram[:, :1] > 0, histogram, 0).cumsum(axis=2)
    left = cumulative.swapaxes(0, 1)
    right = (cumulative[:, :, -1:] - cumulative).swapaxes(0, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diff = left[1] / left[0] - right[1] / right[0]
        gains = np.where(
            left[0] * right[0] > 0,
            left[0] * right[0] * (mean_diff / cumulative[0, 0, -1]) ** 2,
            0,
        )
    if gains.max() <= 0:
        return None
    feature, split_bin = np.argwhere(gains >= EQUAL_GAIN * gains.max())[0].tolist()
    # Assign bins with no training rows to the nearer side of the split.
    num_empty_bins = int(np.argmax(root_histogram[feature, 0, split_bin + 1 :] > 0))
    return (
        feature,
        split_bin + (num_empty_bins + 1) / 2,
        float(gains[feature, split_bin]),
    )
