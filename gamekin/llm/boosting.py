"""Histogram-based gradient-boosted decision trees for log loss, grown level by level."""

from typing import NamedTuple

import numpy as np

_BINS = 32
# L2 regularization on leaf values, and the minimum hessian sum per leaf.
_PENALTY, _MIN_CURVATURE = 1.0, 0.05


class BoostedTrees(NamedTuple):
    """Complete binary trees, one per row. The root is node 1; node n has children 2n and 2n + 1.

    A sample goes to the right child if its value of the node's feature exceeds the threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log odds of label 1 for each row of `samples`."""
        n_leaves = self.leaves.shape[1]
        total = np.zeros(len(samples))
        values = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        for features, thresholds, leaves in zip(*self):
            node = np.ones(len(samples), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                node = 2 * node + (
                    values[row_offsets + features[node]] > thresholds[node]
                )
            total += leaves[node - n_leaves]
        return total


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.35,
    rows_per_tree: int = 12_000,
    seed: int = 0,
) -> BoostedTrees:
    """Fit each tree to the residuals of the previous trees with one Newton step.

    Each tree trains on about `rows_per_tree` rows. Rows are importance-sampled by gradient size and
    weighted by inverse probability, so that the few hard examples are always included.
    """
    rng = np.random.default_rng(seed)
    edges = np.array(
        [_compute_bin_edges(column) for column in samples.T], samples.dtype
    )
    bins = np.stack(
        [
            np.searchsorted(col_edges, column)
            for col_edges, column in zip(edges, samples.T)
        ],
        axis=1,
    )
    bins = bins.astype(np.uint8)
    log_odds = np.zeros(len(samples))
    trees = []
    for _ in range(n_trees):
        prob = 0.5 + 0.5 * np.tanh(log_odds / 2)
        grad, hess = prob - labels, prob * (1 - prob)
        importance = np.abs(grad) + np.abs(grad).mean() + 1e-12
        inclusion_prob = np.minimum(rows_per_tree * importance / importance.sum(), 1)
        sampled_idx = np.flatnonzero(rng.random(len(samples)) < inclusion_prob)
        weighted_stats = (
            stat[sampled_idx] / inclusion_prob[sampled_idx] for stat in (grad, hess)
        )
        features, split_bins, leaves = _grow_tree(
            bins[sampled_idx], *weighted_stats, depth
        )
        trees.append((features, edges[features, split_bins], learning_rate * leaves))
        log_odds += BoostedTrees(*(field[None] for field in trees[-1])).log_odds(
            samples
        )
    return BoostedTrees(*map(np.array, zip(*trees)))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges. The last is infinite, so a split there sends every sample left."""
    quantiles = np.unique(
        np.quantile(column, np.linspace(0, 1, _BINS - 1), method="lower")
    )
    return np.pad(quantiles, (0, _BINS - len(quantiles)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray, grad: np.ndarray, hess: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree; return each node's split feature and last left bin, and the leaf values."""
    n_samples, n_features = bins.shape
    features = np.zeros(1 << depth, np.int64)
    split_bins = np.full(1 << depth, _BINS - 1)
    flat_bins, node = bins + np.arange(n_features) * _BINS, np.zeros(
        n_samples, np.int64
    )
    repeated_stats = [np.repeat(stat, n_features) for stat in (grad, hess)]
    for level in range(depth):
        shape = (1 << level, n_features, _BINS)
        hist_idx = (flat_bins + node[:, None] * n_features * _BINS).ravel()
        grad_sums, hess_sums = (
            np.bincount(hist_idx, stat, np.prod(shape)).reshape(shape).cumsum(axis=2)
            for stat in repeated_stats
        )
        right_grad, right_hess = (
            stat[..., -1:] - stat for stat in (grad_sums, hess_sums)
        )
        gain = grad_sums**2 / (hess_sums + _PENALTY) + right_grad**2 / (
            right_hess + _PENALTY
        )
        gain -= gain[..., -1:]
        gain[np.minimum(hess_sums, right_hess) < _MIN_CURVATURE] = 0
        gain = gain.reshape(1 << level, -1)
        feature, split_bin = np.divmod(gain.argmax(axis=1), _BINS)
        split_bin[gain.max(axis=1) <= 0] = _BINS - 1
        features[1 << level : 2 << level], split_bins[1 << level : 2 << level] = (
            feature,
            split_bin,
        )
        node = 2 * node + (bins[np.arange(n_samples), feature[node]] > split_bin[node])
    grad_sums, hess_sums = (
        np.bincount(node, stat, 1 << depth) for stat in (grad, hess)
    )
    return features, split_bins, -grad_sums / (hess_sums + _PENALTY)
