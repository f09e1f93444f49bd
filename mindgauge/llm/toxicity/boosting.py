"""Histogram gradient boosting for log loss (Friedman 2001), and isotonic calibration."""

from dataclasses import dataclass

import numpy as np

_BINS = 64


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees in heap order, one per row; a value above the threshold goes right."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, X: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row of the feature matrix `X`."""
        n_trees, n_leaves = self.leaves.shape
        tree_idx = np.arange(n_trees)
        nodes = np.ones((len(X), n_trees), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(X, self.features[tree_idx, nodes], axis=1)
            nodes = 2 * nodes + (values > self.thresholds[tree_idx, nodes])
        return self.base + self.leaves[tree_idx, nodes - n_leaves].sum(axis=1)


def fit_boosted_trees(
    X: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    depth: int = 3,
    learning_rate: float = 0.2,
    l2_reg: float = 3.0,
) -> TreeEnsemble:
    """Fit trees by Newton boosting with shrinkage, sampling half of the features per tree."""
    bin_edges = np.array([_compute_bin_edges(column) for column in X.T])
    binned = np.column_stack([np.searchsorted(*pair) for pair in zip(bin_edges, X.T)])
    base_margin = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    shape = n_trees, 2**depth
    ensemble = TreeEnsemble(
        base_margin, np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape)
    )
    margins = np.full(len(X), base_margin)
    rng = np.random.default_rng(0)
    for tree_idx in range(n_trees):
        feature_subset = rng.permutation(len(bin_edges))[: (len(bin_edges) + 1) // 2]
        bins, nodes = binned[:, feature_subset], np.zeros(len(X), np.int64)
        probs = 1 / (1 + np.exp(-margins))
        derivatives = labels - probs, probs * (1 - probs)
        for n_nodes in (2**level for level in range(depth)):
            split_col, split_bin = _find_best_splits(
                bins, nodes, n_nodes, derivatives, l2_reg
            )
            ensemble.features[tree_idx, n_nodes : 2 * n_nodes] = feature_subset[
                split_col
            ]
            ensemble.thresholds[tree_idx, n_nodes : 2 * n_nodes] = bin_edges[
                feature_subset[split_col], split_bin
            ]
            nodes = 2 * nodes + (
                bins[np.arange(len(X)), split_col[nodes]] > split_bin[nodes]
            )
        gradient, hessian = (
            np.bincount(nodes, derivative, 2**depth) for derivative in derivatives
        )
        ensemble.leaves[tree_idx] = learning_rate * gradient / (hessian + l2_reg)
        margins += ensemble.leaves[tree_idx, nodes]
    return ensemble


def fit_isotonic(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the knots of an isotonic regression of labels on margins (pool adjacent violators)."""
    unique_margins, group_idx = np.unique(margins, return_inverse=True)
    pools = []
    for high, positives, size in zip(
        unique_margins, np.bincount(group_idx, labels), np.bincount(group_idx)
    ):
        low = high
        while pools and pools[-1][2] * size >= positives * pools[-1][3]:
            low, _, prev_positives, prev_size = pools.pop()
            positives = positives + prev_positives
            size = size + prev_size
        pools.append((low, high, positives, size))
    pool_stats = np.array(pools or [(0, 0, 0, 1)], float)
    return pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges at value midpoints, spreading distinct values evenly across bins."""
    values = np.unique(column)
    midpoints = np.append((values[1:] + values[:-1]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, _BINS).round().astype(int)]


def _find_best_splits(
    bins: np.ndarray, nodes: np.ndarray, n_nodes: int, derivatives: tuple, l2_reg: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain split as a column index and the left child's last bin."""
    shape = n_nodes, bins.shape[1], _BINS
    hist_idx = (
        (nodes[:, None] * shape[1] + np.arange(shape[1])) * _BINS + bins
    ).ravel()
    gradient, hessian = (
        np.bincount(hist_idx, derivative.repeat(shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for derivative in derivatives
    )
    gains = gradient**2 / (hessian + l2_reg)
    gains += (gradient[..., -1:] - gradient) ** 2 / (
        hessian[..., -1:] - hessian + l2_reg
    )
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), _BINS)
