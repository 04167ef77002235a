"""An R-tree over the count vectors of sets, for Jaccard range queries.

Tokens are hashed into groups, and each set is represented by its vector of per-group counts. The
overlap of two sets is at most the sum of their element-wise minima, and a bounding box's upper
corner gives the same bound for all points inside it. See Zhang et al., "A Transformation-Based
Framework for KNN Set Similarity Search" (TKDE 2020).
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

N_GROUPS = 256
FANOUT = 16


def count_vector(tokens: np.ndarray) -> np.ndarray:
    """Count the 64-bit token hashes in each group."""
    return np.bincount(tokens % N_GROUPS, minlength=N_GROUPS).astype(np.int32)


def meets_jaccard_threshold(
    overlap: np.ndarray, summed_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether sets with this overlap meet the Jaccard threshold, using integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (summed_sizes - overlap) * threshold.numerator
    )


class CountTree:
    """A packed R-tree whose nodes store their subtree's upper corner and minimum set size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray) -> None:
        self._order = _packing_order(points, np.arange(len(points)))
        corners = points[self._order]
        min_sizes = sizes[self._order]
        self._levels = [(corners, min_sizes)]
        while len(corners) > FANOUT:
            child_offsets = np.arange(0, len(corners), FANOUT)
            corners = np.maximum.reduceat(corners, child_offsets)
            min_sizes = np.minimum.reduceat(min_sizes, child_offsets)
            self._levels.insert(0, (corners, min_sizes))

    def candidates(
        self, query: np.ndarray, query_size: int, threshold: Fraction
    ) -> np.ndarray:
        """Return indices of points that may meet the threshold, by descending overlap bound."""
        nodes = np.zeros(1, np.int64)
        for corners, min_sizes in self._levels:
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(corners)]
            bounds = np.minimum(corners[nodes], query).sum(axis=1)
            mask = meets_jaccard_threshold(
                bounds, query_size + np.maximum(min_sizes[nodes], bounds), threshold
            )
            nodes, bounds = nodes[mask], bounds[mask]
        return self._order[nodes[np.argsort(-bounds, kind="stable")]]


def _packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points into full leaves by recursively splitting along the widest dimension."""
    if len(indices) <= FANOUT:
        return indices
    split_dim = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, split_dim], kind="stable")]
    split = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [_packing_order(points, side) for side in (indices[:split], indices[split:])]
    )
