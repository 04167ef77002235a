"""A small byte-level CNN with multiple filter widths, max pooling and a softmax output."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 96
FILTER_WIDTHS = (2, 3, 5)
# Adjacent windows overlap just enough for the widest filter to cover every position.
STRIDE = WINDOW_BYTES - max(FILTER_WIDTHS) + 1
BATCH_SIZE = 96

_PAD_ID = 256
_EMBEDDING_SIZE = 8
_LEARNING_RATE = 0.02


class ByteNetwork(NamedTuple):
    """Network weights. Narrower filters are zero-padded so one matrix product applies them all."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities for each column of `windows`."""
        _, feature_maps = self._convolve(windows)
        return self._classify(feature_maps.max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        patches, feature_maps = self._convolve(windows)
        max_indices = feature_maps.argmax(axis=0)[None]
        hidden, grad_logits = self._classify(
            np.take_along_axis(feature_maps, max_indices, axis=0)[0]
        )
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_hidden = grad_logits @ self.output.T * (hidden > 0)
        grad_feature_maps = np.zeros_like(feature_maps)
        np.put_along_axis(grad_feature_maps, max_indices, grad_hidden[None], axis=0)
        grad_feature_maps = grad_feature_maps.reshape(len(patches), -1)
        grad_patches = (grad_feature_maps @ self.filters.T).reshape(-1, _EMBEDDING_SIZE)
        byte_ids = sliding_window_view(windows, max(FILTER_WIDTHS), axis=0).ravel()
        grad_embedding = [
            np.bincount(byte_ids, column, _PAD_ID + 1) for column in grad_patches.T
        ]
        return ByteNetwork(
            np.stack(grad_embedding, axis=1),
            patches.T @ grad_feature_maps,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        byte_ids = sliding_window_view(windows, max(FILTER_WIDTHS), axis=0)
        patches = self.embedding.take(byte_ids, axis=0).reshape(-1, len(self.filters))
        return patches, (patches @ self.filters).reshape(*byte_ids.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one column of `WINDOW_BYTES` bytes per start offset, padded past the text's end."""
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(_PAD_ID)
    )


def train_network(
    data: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    filters_per_width: int,
    steps: int,
) -> ByteNetwork:
    """Train with Adam on randomly sampled text windows. A fixed seed makes this deterministic."""
    rng = np.random.default_rng(0)
    widths = np.repeat(FILTER_WIDTHS, filters_per_width)
    filter_mask = (
        np.arange(max(FILTER_WIDTHS) * _EMBEDDING_SIZE)[:, None]
        < widths * _EMBEDDING_SIZE
    )
    n_classes = labels.max() + 1
    initial_weights = (
        rng.normal(0, 0.5, (_PAD_ID + 1, _EMBEDDING_SIZE)),
        rng.normal(0, 0.2, filter_mask.shape) * filter_mask,
        np.zeros(len(widths)),
        rng.normal(0, 0.1, (len(widths), n_classes)),
        np.zeros(n_classes),
    )
    network = ByteNetwork(*(weights.astype(np.float32) for weights in initial_weights))
    # Zero the embeddings of bytes absent from the training data so they cannot activate a filter.
    network.embedding[
        np.setdiff1d(np.arange(_PAD_ID), np.flatnonzero(np.bincount(data)))
    ] = 0
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step in range(1, steps + 1):
        text_indices = rng.integers(len(labels), size=BATCH_SIZE)
        text_starts = offsets[text_indices]
        ends = offsets[text_indices + 1]
        starts = rng.integers(
            text_starts, np.maximum(text_starts, ends - WINDOW_BYTES), endpoint=True
        )
        # Randomly truncate some windows to mimic short texts and final lines.
        ends = np.minimum(
            ends, starts + rng.integers(8, 3 * WINDOW_BYTES, size=BATCH_SIZE)
        )
        gradients = network.gradients(
            extract_windows(data, starts, ends), labels[text_indices]
        )
        gradients.filters[~filter_mask] = 0
        lr = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        for weights, gradient, (mean, mean_sq) in zip(network, gradients, moments):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            weights -= (
                lr
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8)
            )
    return network
