"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete, so the children of node i are 2i + 1 and 2i + 2, and prediction is
vectorised over all rows and trees with one array operation per level.
"""

from dataclasses import dataclass

import numpy as np

BINS = 256
L2_PENALTY = 1.0
MIN_LEAF_HESSIAN = 0.2


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble with one array row per tree. A ``feature`` above ``threshold`` goes right."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    prior: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of features."""
        n_trees, n_internal_nodes = self.feature.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(features), n_trees), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(features, self.feature[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[tree, node])
        return _sigmoid(
            self.prior + self.leaf[tree, node - n_internal_nodes].sum(axis=1)
        )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the midpoints between distinct quantiles, padded to ``BINS`` with infinity."""
    quantiles = np.unique(
        np.quantile(values, np.linspace(0, 1, BINS), method="nearest")
    )
    edges = (quantiles[:-1] + quantiles[1:]) / 2
    return np.pad(edges, (0, BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node of a level.

    If no split has a positive gain, all bins go to the left child.
    """
    n_features = bins.shape[1]
    flat_bins = (
        (node[:, None] * n_features + np.arange(n_features)) * BINS + bins
    ).ravel()

    def cumulative_histogram(weights: np.ndarray) -> np.ndarray:
        hist = np.bincount(
            flat_bins, np.repeat(weights, n_features), n_nodes * n_features * BINS
        )
        return hist.reshape(n_nodes, n_features, BINS).cumsum(axis=2)

    left_g = cumulative_histogram(gradient)
    left_h = cumulative_histogram(hessian)
    right_g = left_g[..., -1:] - left_g
    right_h = left_h[..., -1:] - left_h
    score = left_g**2 / (left_h + L2_PENALTY) + right_g**2 / (right_h + L2_PENALTY)
    gain = (score - score[..., -1:]) * (np.minimum(left_h, right_h) >= MIN_LEAF_HESSIAN)
    gain = gain.reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), BINS)
    return feature, np.where(gain.max(axis=1) > 0, split_bin, BINS - 1)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss. With no rows, the model predicts 0.5."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    shape = (n_trees, 2**depth - 1)
    model = BoostedTrees(
        np.zeros(shape, np.int64),
        np.full(shape, np.inf),
        np.zeros((n_trees, 2**depth)),
        prior,
    )
    if not len(features):
        return model
    edges = np.array([_compute_bin_edges(column) for column in features.T])
    bins = np.column_stack([np.searchsorted(*pair) for pair in zip(edges, features.T)])
    margins = np.full(len(features), prior)
    row_indices = np.arange(len(features))
    for tree in range(n_trees):
        predicted = _sigmoid(margins)
        gradient, hessian = predicted - labels, predicted * (1 - predicted)
        node = np.zeros(len(features), np.int64)
        for n_nodes in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                bins, node, n_nodes, gradient, hessian
            )
            model.feature[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
            model.threshold[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                feature, split_bin
            ]
            node = 2 * node + (bins[row_indices, feature[node]] > split_bin[node])
        leaf_g, leaf_h = (
            np.bincount(node, weights, 2**depth) for weights in (gradient, hessian)
        )
        model.leaf[tree] = -learning_rate * leaf_g / (leaf_h + L2_PENALTY)
        margins += model.leaf[tree, node]
    return model
