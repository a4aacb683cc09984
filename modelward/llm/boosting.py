"""Gradient-boosted trees and isotonic calibration for a bounded sample of dense feature rows."""

from typing import NamedTuple

import numpy as np

_N_BINS = 64
_L2_REGULARIZATION = 1.0


class BoostedTrees(NamedTuple):
    """Complete binary trees in heap order. Rows go right when the feature exceeds the threshold."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Predict the log-odds of the positive class for each row."""
        margins = np.full(len(rows), self.base)
        row_idx = np.arange(len(rows))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.ones(len(rows), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                node = 2 * node + (rows[row_idx, features[node]] > thresholds[node])
            margins += leaves[node - len(leaves)]
        return margins


class IsotonicCalibrator(NamedTuple):
    """A non-decreasing, piecewise-linear mapping from raw scores to probabilities."""

    scores: np.ndarray
    rates: np.ndarray

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each raw score."""
        return np.interp(scores, self.scores, self.rates)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    depth: int = 3,
    learning_rate: float = 0.25,
) -> BoostedTrees:
    """Fit trees to the logistic loss using Newton boosting and histogram-based split finding."""
    bin_edges = np.stack([_compute_bin_edges(values) for values in rows.T])
    bins = np.stack(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, rows.T)]
    )
    base_margin = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    shape = (n_trees, 2**depth)
    model = BoostedTrees(
        base_margin, np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape)
    )

    log_odds = np.full(len(rows), base_margin)
    row_idx = np.arange(len(rows))
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        probabilities = logistic(log_odds)
        residuals, weights = labels - probabilities, probabilities * (1 - probabilities)
        node = np.zeros(len(rows), np.int64)
        for n_nodes in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                bins, node, n_nodes, residuals, weights
            )
            features[n_nodes : 2 * n_nodes] = feature
            thresholds[n_nodes : 2 * n_nodes] = bin_edges[feature, split_bin]
            node = 2 * node + (bins[feature[node], row_idx] > split_bin[node])
        gradient, hessian = (
            np.bincount(node, v, len(leaves)) for v in (residuals, weights)
        )
        leaves[:] = learning_rate * gradient / (hessian + _L2_REGULARIZATION)
        log_odds += leaves[node]
    return model


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return a feature's upper bin edges: midpoints between distinct values, padded with inf."""
    unique_values = np.unique(values)
    midpoints = (unique_values[1:] + unique_values[:-1]) / 2
    if len(midpoints) >= _N_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _N_BINS - 1).astype(int)
        ]
    return np.pad(midpoints, (0, _N_BINS - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left-child bin of the highest-gain split per node in a level."""
    node_bins = bins + node * _N_BINS

    def cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = np.stack(
            [np.bincount(idx, values, n_nodes * _N_BINS) for idx in node_bins]
        )
        return histograms.reshape(-1, n_nodes, _N_BINS).swapaxes(0, 1).cumsum(axis=2)

    gradient = cumulative_histograms(residuals)
    hessian = cumulative_histograms(weights)
    gain = gradient**2 / (hessian + _L2_REGULARIZATION)
    gain += (gradient[..., -1:] - gradient) ** 2 / (
        hessian[..., -1:] - hessian + _L2_REGULARIZATION
    )
    return np.divmod(gain.reshape(n_nodes, -1).argmax(axis=1), _N_BINS)


def fit_isotonic(scores: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
    """Fit isotonic regression with pool adjacent violators (PAVA); predicts 0 if input is empty."""
    if len(scores) == 0:
        return IsotonicCalibrator(np.zeros(1), np.zeros(1))
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    pools: list[tuple[float, float, float, int]] = []
    for score, positives, count in zip(
        unique_scores, np.bincount(inverse, labels), np.bincount(inverse)
    ):
        min_score = score
        while pools and pools[-1][2] / pools[-1][3] >= positives / count:
            min_score, _, prev_positives, prev_count = pools.pop()
            positives = positives + prev_positives
            count = count + prev_count
        pools.append((min_score, score, positives, count))
    pool_stats = np.array(pools)
    return IsotonicCalibrator(
        pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)
    )
