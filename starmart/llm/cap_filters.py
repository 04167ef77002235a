"""Spherical-cap filters built from random product codes.

A filter is a direction, and a unit vector passes it if their inner product exceeds a threshold. A
code's directions are all concatenations of one short codeword from each of a few blocks, so list
decoding can find the matches among hundreds of millions without an exhaustive search. See Becker,
Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching with applications to
lattice sieving" (2016).
"""

from __future__ import annotations

import numpy as np

_N_BLOCKS, _N_CODEWORDS = 4, 128
_MIN_BLOCK_SIZE = 8
_PASSES_PER_CODE = 2
_N_PROBES = 256
_MAX_CACHED_FILTERS = 4


class CapFilters:
    """`n_codes` independent codes for a given dimension, seeded to be identical across tasks."""

    def __init__(self, dimension: int, n_codes: int) -> None:
        rng = np.random.default_rng(dimension)
        block_size = max(-(-dimension // _N_BLOCKS), _MIN_BLOCK_SIZE)
        padded_dim = block_size * _N_BLOCKS
        self._rotation = np.linalg.qr(rng.normal(size=(padded_dim, dimension))).Q.T
        self._shuffles = [rng.permutation(padded_dim) for _ in range(n_codes)]
        codewords = unit(
            rng.normal(size=(n_codes, _N_BLOCKS, _N_CODEWORDS, block_size))
        )
        self._codewords = (codewords / np.sqrt(_N_BLOCKS)).astype(np.float32)

        # Lower the threshold until a random vector passes the target number of filters on average.
        probe_scores = self._block_scores(
            unit(rng.normal(size=(_N_PROBES, padded_dim))), 0
        )
        self.threshold = 7 / np.sqrt(padded_dim)
        while (
            len(list_decode(probe_scores, self.threshold)[0])
            < _PASSES_PER_CODE * _N_PROBES
        ):
            self.threshold *= 0.99

    def passed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and the ids of the filters those rows pass.

        A vector outside all of a code's caps is assigned to that code's nearest direction.
        """
        rotated = (unit_vectors @ self._rotation).astype(np.float32)
        rows = []
        filter_ids = []
        for code in range(len(self._codewords)):
            scores = self._block_scores(rotated, code)
            best_scores = scores.max(axis=2).sum(axis=0) - 1e-6
            matched_rows, directions = list_decode(
                scores, np.minimum(self.threshold, best_scores)
            )
            rows.append(matched_rows)
            filter_ids.append(directions + code * _N_CODEWORDS**_N_BLOCKS)
        return np.concatenate(rows), np.concatenate(filter_ids)

    def _block_scores(self, rotated: np.ndarray, code: int) -> np.ndarray:
        blocks = np.stack(np.hsplit(rotated[:, self._shuffles[code]], _N_BLOCKS))
        return blocks @ self._codewords[code].transpose(0, 2, 1)


# A plain dict is serialized with the task; a cached function must be importable on executors.
_filter_cache: dict[tuple[int, int], CapFilters] = {}


def get_cap_filters(dimension: int, n_codes: int) -> CapFilters:
    """Return the filters for a dimension, cached for reuse across a task's batches."""
    if (dimension, n_codes) not in _filter_cache:
        if len(_filter_cache) == _MAX_CACHED_FILTERS:
            _filter_cache.clear()
        _filter_cache[dimension, n_codes] = CapFilters(dimension, n_codes)
    return _filter_cache[dimension, n_codes]


def list_decode(
    scores: np.ndarray, threshold: float | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find every (row, direction) whose `scores[block, row, codeword]` sum to at least `threshold`.

    Candidates are extended block by block and pruned once even the best remaining codewords cannot
    reach the threshold.
    """
    max_scores = scores.max(axis=2)
    slack = max_scores.sum(axis=0) - threshold
    rows = np.arange(len(slack))
    directions = np.zeros(len(slack), np.int64)
    for losses in max_scores[:, :, None] - scores:
        candidates, codewords = np.nonzero(losses[rows] <= slack[:, None])
        rows = rows[candidates]
        directions = directions[candidates] * scores.shape[2] + codewords
        slack = slack[candidates] - losses[rows, codewords]
    return rows, directions


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors in double precision, rescaling first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)
