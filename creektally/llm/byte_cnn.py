"""A small convolutional classifier over UTF-8 bytes, in NumPy.

The network consists of a byte embedding, convolution filters of several widths, max pooling over
each window, and a softmax output layer (Kim, "Convolutional neural networks for sentence
classification", 2014).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4, 5)
EMBEDDING_SIZE = 8
WINDOWS_PER_STEP = 64
# This byte never occurs in UTF-8.
PADDING = b"\xff"

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Windows overlap just enough to apply each filter exactly once at every byte offset.
_STRIDE = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
_WINDOWS_PER_BATCH = 32
_LEARNING_RATE = 0.01


class Weights(NamedTuple):
    """The network's parameters, or the gradient of its loss."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def train(examples: Sequence[bytes], filters_per_width: int, steps: int) -> Weights:
    """Train with Adam on each class's ``draw_windows`` output, sampling classes uniformly.

    The random seed is fixed, so the same examples always produce the same weights.
    """
    class_windows = [
        np.frombuffer(data, np.uint8).reshape(-1, WINDOW_BYTES) for data in examples
    ]
    rng = np.random.default_rng(0)
    weights = init_weights(rng, filters_per_width, len(examples))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        labels = rng.integers(len(examples), size=WINDOWS_PER_STEP)
        windows = np.stack(
            [
                class_windows[label][rng.integers(len(class_windows[label]))]
                for label in labels
            ]
        )
        lr = _LEARNING_RATE * (1 - (step - 1) / steps)
        grads = compute_gradient(weights, windows, labels)
        for param, grad, m, v in zip(weights, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return weights


def classify(weights: Weights, texts: Sequence[bytes]) -> np.ndarray:
    """Return each text's class probabilities as a length-weighted average over its windows."""
    windows, byte_counts = zip(*map(windows_of, texts))
    offsets = np.cumsum([0, *map(len, windows[:-1])])
    windows = np.concatenate(windows)
    byte_counts = np.concatenate(byte_counts)
    batches = np.split(
        windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
    )
    window_probs = np.concatenate(
        [predict_probabilities(weights, batch) for batch in batches]
    )
    weighted_sums = np.add.reduceat(window_probs * byte_counts[:, None], offsets)
    return weighted_sums / weighted_sums.sum(axis=1, keepdims=True)


def windows_of(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's fixed-length windows and their byte counts, excluding overlap and padding."""
    text = b" " + text.lower()
    starts = np.arange(0, len(text), _STRIDE)
    padded = np.frombuffer(text.ljust(starts[-1] + WINDOW_BYTES, PADDING), np.uint8)
    windows = sliding_window_view(padded, WINDOW_BYTES)[::_STRIDE]
    return windows, np.minimum(_STRIDE, len(text) - starts)


def draw_windows(text: bytes, count: int, seed: int) -> bytes:
    """Sample training windows at random offsets in a text and concatenate them.

    Windows start at a word boundary if one is nearby. Half are truncated to simulate short texts.
    """
    text, windows = b" " + text.lower(), []
    for start_sample, length_sample in (
        np.random.default_rng(seed).random((count, 2)).tolist()
    ):
        length = min(WINDOW_BYTES, int(4 * (WINDOW_BYTES / 4) ** (2 * length_sample)))
        start = int(start_sample * max(1, len(text) - length // 2))
        if (space_index := text.rfind(b" ", max(0, start - 16), start + 1)) >= 0:
            start = space_index
        windows.append(text[start : start + length].ljust(WINDOW_BYTES, PADDING))
    return b"".join(windows)


def init_weights(
    rng: np.random.Generator, filters_per_width: int, n_classes: int
) -> Weights:
    """Initialize random weights. All filters share one matrix, zero-padded to the maximum width."""
    width_mask = _build_width_mask(filters_per_width * len(FILTER_WIDTHS))
    params = (
        rng.normal(size=(256, EMBEDDING_SIZE)),
        rng.normal(size=width_mask.shape)
        * width_mask
        / np.sqrt(width_mask.sum(axis=0)),
        np.zeros(width_mask.shape[1]),
        rng.normal(scale=0.05, size=(width_mask.shape[1], n_classes)),
        np.zeros(n_classes),
    )
    return Weights(*(param.astype(np.float32) for param in params))


def predict_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return the class probabilities for each window."""
    _, _, activations = _convolve(weights, windows)
    return _apply_output_layer(weights, activations.max(axis=0))[1]


def compute_gradient(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the mean cross-entropy gradient, which flows only through the max activations."""
    ngrams, inputs, activations = _convolve(weights, windows)
    features, grad_logits = _apply_output_layer(weights, activations.max(axis=0))
    grad_logits[np.arange(len(labels)), labels] -= 1
    grad_logits /= len(labels)

    grad_pooled = (grad_logits @ weights.output.T) * (features > 0)
    max_indices = activations.argmax(axis=0), np.arange(len(windows))[:, None]
    grad_filters = np.einsum("wfi,wf->if", inputs[max_indices], grad_pooled)
    grad_inputs = (grad_pooled[:, :, None] * weights.filters.T).reshape(
        -1, EMBEDDING_SIZE
    )
    byte_ids = ngrams[max_indices].ravel()
    return Weights(
        np.stack(
            [np.bincount(byte_ids, column, minlength=256) for column in grad_inputs.T],
            axis=1,
        ),
        grad_filters * _build_width_mask(grad_filters.shape[1]),
        grad_pooled.sum(axis=0),
        features.T @ grad_logits,
        grad_logits.sum(axis=0),
    )


def _convolve(weights: Weights, windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return byte n-grams, embeddings and filter activations, indexed by position and window."""
    ngrams = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1).transpose(1, 0, 2)
    inputs = weights.embedding.take(ngrams, axis=0).reshape(_STRIDE * len(windows), -1)
    shape = _STRIDE, len(windows), -1
    return ngrams, inputs.reshape(shape), (inputs @ weights.filters).reshape(shape)


def _apply_output_layer(
    weights: Weights, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    features = np.maximum(pooled + weights.filter_bias, 0)
    logits = features @ weights.output + weights.output_bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _build_width_mask(n_filters: int) -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, n_filters // len(FILTER_WIDTHS))
    return (
        np.arange(_MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None] < widths * EMBEDDING_SIZE
    )
