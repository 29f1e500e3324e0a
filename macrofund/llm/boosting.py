"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

BINS = 256
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row. Node n has children 2n + 1 and 2n + 2.

    A sample goes right if its value of `features[tree, node]` exceeds `thresholds[tree, node]`.
    Nodes with no useful split have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's positive-class probability, vectorised over samples and trees."""
        row_idx = np.arange(len(samples))[:, None]
        tree_idx = np.arange(len(self.leaves))
        nodes = np.zeros((len(samples), len(tree_idx)), np.int64)
        n_internal = self.features.shape[1]
        for _ in range(n_internal.bit_length()):
            goes_right = (
                samples[row_idx, self.features[tree_idx, nodes]]
                > self.thresholds[tree_idx, nodes]
            )
            nodes = 2 * nodes + 1 + goes_right
        return _sigmoid(
            self.bias + self.leaves[tree_idx, nodes - n_internal].sum(axis=1)
        )


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Minimise logistic loss with Newton steps. A model fitted on no samples predicts 0.5."""
    n_trees = n_trees if len(labels) else 0
    n_internal = 2**depth - 1
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    shape = (n_trees, n_internal)
    model = BoostedTrees(
        bias,
        np.zeros(shape, np.int64),
        np.zeros(shape),
        np.zeros((n_trees, n_internal + 1)),
    )
    edges = np.array([_bin_edges(column) for column in samples.T])
    binned = np.array([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    margins = np.full(len(labels), bias)
    row_idx = np.arange(len(labels))
    rng = np.random.default_rng(0)

    for tree in range(n_trees):
        predictions = _sigmoid(margins)
        gradients, hessians = predictions - labels, predictions * (1 - predictions)
        # Subsample half of the features per tree so the model does not rely on a single feature.
        feature_subset = rng.permutation(len(binned))[: (len(binned) + 1) // 2]
        node_idx, subset_bins = np.zeros(len(labels), np.int64), binned[feature_subset]
        for n_nodes in 2 ** np.arange(depth):
            split_features, split_bins = _find_best_splits(
                subset_bins, node_idx, n_nodes, gradients, hessians
            )
            split_features = feature_subset[split_features]
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            model.features[tree, level] = split_features
            model.thresholds[tree, level] = edges[split_features, split_bins]
            node_idx = 2 * node_idx + (
                binned[split_features[node_idx], row_idx] > split_bins[node_idx]
            )
        grad_sum, hess_sum = (
            np.bincount(node_idx, w, n_internal + 1) for w in (gradients, hessians)
        )
        model.leaves[tree] = -learning_rate * grad_sum / (hess_sum + _L2_PENALTY)
        margins += model.leaves[tree, node_idx]
    return model


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return `BINS` upper bin edges: the midpoints between quantiles, padded with infinity."""
    ranks = np.linspace(0, len(column) - 1, min(len(column), BINS), dtype=int)
    quantiles = np.unique(np.sort(column)[ranks])
    edges = (quantiles[:-1] + quantiles[1:]) / 2
    return np.pad(edges, (0, BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    node_idx: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin that goes left for each node in a level."""
    histogram_idx = binned + node_idx * BINS

    def build_cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(row, weights, n_nodes * BINS).reshape(n_nodes, BINS)
            for row in histogram_idx
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def score(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + _L2_PENALTY)

    left = build_cumulative_histograms(gradients), build_cumulative_histograms(hessians)
    totals = [sums[..., -1:] for sums in left]
    gains = (
        score(*left) + score(totals[0] - left[0], totals[1] - left[1]) - score(*totals)
    )
    split_features, split_bins = np.divmod(
        gains.reshape(n_nodes, -1).argmax(axis=1), BINS
    )
    return split_features, np.where(gains.max(axis=(1, 2)) > 1e-9, split_bins, BINS - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
