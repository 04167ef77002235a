"""Gradient-boosted trees and isotonic calibration for labelled data that fits in memory."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_N_BINS = 32
_LEARNING_RATE = 0.2
_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 2.0


class Forest(NamedTuple):
    """An ensemble of complete binary trees stored in heap order.

    Node n branches right if the feature indexed by `features[:, n]` exceeds `thresholds[:, n]`.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        rows = np.arange(len(samples))[:, None]
        trees = np.arange(len(self.leaves))
        nodes = np.ones((len(samples), len(trees)), int)
        n_leaves = self.leaves.shape[1]
        for _ in range(n_leaves.bit_length() - 1):
            feature_values = samples[rows, self.features[trees, nodes]]
            nodes = 2 * nodes + (feature_values > self.thresholds[trees, nodes])
        return self.prior + self.leaves[trees, nodes - n_leaves].sum(axis=1)


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
) -> Forest:
    """Fit trees by Newton boosting on the logistic loss, with histogram-based split finding."""
    bin_edges = np.stack([_compute_bin_edges(column) for column in samples.T])
    bins = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)],
        axis=1,
    )
    shape = (n_trees, 1 << depth)
    prior = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    forest = Forest(prior, np.zeros(shape, int), np.zeros(shape), np.zeros(shape))
    log_odds = np.full(len(labels), prior)
    rows = np.arange(len(labels))
    for tree in range(n_trees):
        probs = 1 / (1 + np.exp(-log_odds))
        grad_stats, nodes = (labels - probs, probs * (1 - probs)), np.zeros(
            len(labels), int
        )
        for n_nodes in 1 << np.arange(depth):
            feature, split_bin = _find_best_splits(bins, nodes, n_nodes, grad_stats)
            forest.features[tree, n_nodes : 2 * n_nodes] = feature
            forest.thresholds[tree, n_nodes : 2 * n_nodes] = bin_edges[
                feature, split_bin
            ]
            nodes = 2 * nodes + (bins[rows, feature[nodes]] > split_bin[nodes])
        neg_gradient, hessian = (
            np.bincount(nodes, stat, 1 << depth) for stat in grad_stats
        )
        forest.leaves[tree] = _LEARNING_RATE * neg_gradient / (hessian + _L2_PENALTY)
        log_odds += forest.leaves[tree, nodes]
    return forest


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an increasing isotonic regression by pooling adjacent violators and return its knots."""
    unique_scores, inverse, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools = []
    for score, count, total in zip(unique_scores, counts, np.bincount(inverse, labels)):
        min_score = score
        while pools and pools[-1][3] * count >= total * pools[-1][2]:
            min_score, _, prev_count, prev_total = pools.pop()
            count, total = count + prev_count, total + prev_total
        pools.append((min_score, score, count, total))
    knots = {
        bound: total / count for *bounds, count, total in pools for bound in bounds
    }
    return np.array(list(knots)), np.array(list(knots.values()))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return midpoints of adjacent distinct values at evenly spaced ranks, padded with infinity."""
    values = np.unique(column)
    edges = np.full(_N_BINS, np.inf)
    if len(values) > 1:
        indices = np.unique(np.linspace(0, len(values) - 2, _N_BINS - 1).astype(int))
        edges[: len(indices)] = (values[indices] + values[indices + 1]) / 2
    return edges


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    grad_stats: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin assigned to its left child.

    If no split reaches the minimum gain, all samples go left.
    """
    n_features = bins.shape[1]
    flat_bins = (
        (nodes[:, None] * n_features + np.arange(n_features)) * _N_BINS + bins
    ).ravel()
    neg_gradient, hessian = (
        np.bincount(
            flat_bins, np.repeat(stat, n_features), n_nodes * n_features * _N_BINS
        )
        .reshape(n_nodes, n_features, _N_BINS)
        .cumsum(axis=2)
        for stat in grad_stats
    )
    left_score = neg_gradient**2 / (hessian + _L2_PENALTY)
    right_score = (neg_gradient[..., -1:] - neg_gradient) ** 2 / (
        hessian[..., -1:] - hessian + _L2_PENALTY
    )
    gains = (left_score + right_score - left_score[..., -1:]).reshape(n_nodes, -1)
    best = np.where(
        gains.max(axis=1) >= _MIN_SPLIT_GAIN, gains.argmax(axis=1), _N_BINS - 1
    )
    return np.divmod(best, _N_BINS)
