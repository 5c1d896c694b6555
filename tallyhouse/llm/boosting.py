"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of equal depth, one per row. Node n has children 2n + 1 and 2n + 2.

    A node without a split has an infinite threshold and routes all samples left.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's probability of class 1, traversing all trees level by level."""
        n_trees, n_internal = self.features.shape
        tree = np.arange(n_trees)
        row = np.arange(len(samples))[:, None]
        node = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            goes_right = (
                samples[row, self.features[tree, node]] > self.thresholds[tree, node]
            )
            node = 2 * node + 1 + goes_right
        return _sigmoid(self.prior + self.leaves[tree, node - n_internal].sum(axis=1))


@dataclass(frozen=True)
class Boosting:
    """Trains a forest using Newton steps on the logistic loss and histogram-based splits.

    Attributes:
        l2: L2 regularization strength, which shrinks the values of leaves with few rows.
        min_leaf_rows: minimum number of rows on each side of a split.
        min_gain: minimum loss reduction required for a split, which prevents overfitting to
            noisy labels.
    """

    trees: int = 50
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 3
    min_gain: float = 2.0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Fit a forest to ``labels`` in [0, 1]. With no samples, it always predicts 0.5."""
        n_internal = 2**self.depth - 1
        forest = Forest(
            prior=float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))),
            features=np.zeros((self.trees, n_internal), np.int64),
            thresholds=np.full((self.trees, n_internal), np.inf),
            leaves=np.zeros((self.trees, n_internal + 1)),
        )
        if not len(samples):
            return forest
        edges = np.stack([self._bin_edges(column) for column in samples.T])
        binned = np.stack(
            [cuts.searchsorted(column) for cuts, column in zip(edges, samples.T)]
        )
        margin = np.full(len(samples), forest.prior)
        row = np.arange(len(samples))
        for tree in range(self.trees):
            prob = _sigmoid(margin)
            neg_grad, hess = labels - prob, prob * (1 - prob)
            node = np.zeros(len(samples), np.int64)
            for level in range(self.depth):
                feature, split_bin = self._best_splits(
                    binned, node, 2**level, neg_grad, hess
                )
                nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
                forest.features[tree, nodes] = feature
                forest.thresholds[tree, nodes] = edges[feature, split_bin]
                node = 2 * node + (binned[feature[node], row] > split_bin[node])
            neg_grad_sum, hess_sum = (
                np.bincount(node, w, n_internal + 1) for w in (neg_grad, hess)
            )
            forest.leaves[tree] = (
                self.learning_rate * neg_grad_sum / (hess_sum + self.l2)
            )
            margin += forest.leaves[tree, node]
        return forest

    def _bin_edges(self, values: np.ndarray) -> np.ndarray:
        """Compute upper bin edges as midpoints between quantiles, padded with infinity."""
        quantiles = np.unique(
            np.quantile(values, np.linspace(0, 1, self.bins), method="nearest")
        )
        midpoints = (quantiles[1:] + quantiles[:-1]) / 2
        return np.pad(
            midpoints, (0, self.bins - len(midpoints)), constant_values=np.inf
        )

    def _best_splits(
        self, binned, node, n_nodes, neg_grad, hess
    ) -> tuple[np.ndarray, ...]:
        """Find the best split feature and the left child's last bin for each node in a level."""
        hist_indices = node * self.bins + binned

        def sum_by_side(weights: np.ndarray | None) -> np.ndarray:
            histograms = [
                np.bincount(idx, weights, n_nodes * self.bins) for idx in hist_indices
            ]
            left = (
                np.reshape(histograms, (-1, n_nodes, self.bins))
                .swapaxes(0, 1)
                .cumsum(axis=2)
            )
            return np.stack([left, left[:, :, -1:] - left])

        score = (sum_by_side(neg_grad) ** 2 / (sum_by_side(hess) + self.l2)).sum(axis=0)
        is_valid = sum_by_side(None).min(axis=0) >= self.min_leaf_rows
        gain = np.where(is_valid, (score - score[:, :, -1:]) / 2, 0).reshape(
            n_nodes, -1
        )
        feature, split_bin = np.divmod(gain.argmax(axis=1), self.bins)
        return feature, np.where(
            gain.max(axis=1) > self.min_gain, split_bin, self.bins - 1
        )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
