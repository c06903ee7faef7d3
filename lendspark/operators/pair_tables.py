"""Pairwise feature histograms over cells, used to estimate the splits in the first two levels of a tree."""

from itertools import combinations

import numpy as np


def compute_pair_sums(
    bins: np.ndarray, values: np.ndarray, num_bins: int
) -> np.ndarray:
    """Sum cell values into a 2D histogram for each feature pair. ``bins`` has one row per feature."""
    pairs = combinations(bins.astype(np.min_scalar_type(num_bins**2)), 2)
    sums = [
        np.bincount(first * num_bins + second, values, num_bins**2)
        for first, second in pairs
    ]
    return np.reshape(sums, (-1, num_bins, num_bins))


def sample_cells(
    bins: np.ndarray, weights: np.ndarray, fraction: float
) -> tuple[np.ndarray, np.ndarray]:
    """Sample about ``fraction`` of the cells, favouring high weights. Return their bins and inverse-probability weights."""
    sqrt_weights = np.sqrt(weights)
    probabilities = np.minimum(1, fraction * sqrt_weights / sqrt_weights.mean())
    is_sampled = np.random.default_rng(0).random(len(weights)) < probabilities
    return bins[:, is_sampled], weights[is_sampled] / probabilities[is_sampled]


class PairTables:
    """Exact weights and estimated residuals of all cells, in the layout returned by ``compute_pair_sums``.

    The residuals are refreshed periodically from a full pass over the cells. Between refreshes, a bounded
    sample of cells (``probes``) is used to estimate how much each new tree reduces each entry.
    """

    def __init__(
        self,
        weights: np.ndarray,
        residuals: np.ndarray,
        probes: np.ndarray,
        probe_weights: np.ndarray,
    ) -> None:
        self.weights = weights
        self.residuals = residuals
        self.width = weights.shape[-1]
        self.probes = probes
        self.probe_weights = probe_weights
        probe_sums = compute_pair_sums(probes, probe_weights, self.width)
        self.scale = np.divide(
            weights, probe_sums, out=np.zeros_like(weights), where=probe_sums > 0
        )

    def subtract(self, predictions: np.ndarray) -> None:
        """Update the estimated residuals from a new tree's predictions on the probes."""
        prediction_sums = compute_pair_sums(
            self.probes, self.probe_weights * predictions, self.width
        )
        self.residuals = self.residuals - self.scale * prediction_sums

    def histogram(
        self, feature: int = 0, threshold: float = -1, is_above: bool = True
    ) -> np.ndarray:
        """Return the sums for all cells or one side of a split, indexed by (feature, weight or residual, bin)."""
        bin_mask = (np.arange(self.width) > int(threshold)) == is_above
        sums = np.zeros((len(self.probes), 2, self.width))
        tables = np.stack([self.weights, self.residuals], axis=1)
        for (first, second), table in zip(
            combinations(range(len(self.probes)), 2), tables
        ):
            if feature in (first, second):
                other, table = (
                    (second, table)
                    if feature == first
                    else (first, table.swapaxes(1, 2))
                )
                sums[feature], sums[other] = table.sum(axis=2) * bin_mask, table[
                    :, bin_mask
                ].sum(axis=1)
        return sums
