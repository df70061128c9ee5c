"""A small convolutional network that classifies byte windows.

Filters of several widths are convolved over the one-hot encoded bytes of a window, followed by
global max pooling, ReLU and a softmax layer. See Kim, "Convolutional Neural Networks for Sentence
Classification" (2014).
"""

from typing import NamedTuple

import numpy as np

from ebbtide.llm.ragged import lengths_to_offsets
from ebbtide.llm.texts import Texts

WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 4)

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_TRAIN_BATCH_SIZE = 128
_INFERENCE_BATCH_SIZE = 512
_LEARNING_RATE = 0.03


class Network(NamedTuple):
    """Network parameters. ``kernels[tap, byte, filter]`` is 0 for taps beyond a filter's width."""

    kernels: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    biases: np.ndarray


def split_into_windows(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return lowercased, zero-padded byte windows, their unpadded sizes and per-text offsets."""
    lengths = texts.lengths
    offsets = lengths_to_offsets(-(-lengths // WINDOW_BYTES))
    sizes = np.full(offsets[-1], WINDOW_BYTES)
    sizes[offsets[1:][lengths > 0] - 1] = (lengths[lengths > 0] - 1) % WINDOW_BYTES + 1
    windows = np.zeros((len(sizes), WINDOW_BYTES), np.uint8)
    windows[np.arange(WINDOW_BYTES) < sizes[:, None]] = texts.lowered().data
    return windows, sizes, offsets


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    n_labels: int,
    n_filters: int,
    steps: int,
    seed: int,
) -> Network:
    """Train a network with ``n_filters`` per width using Adam and class-balanced sampling."""
    rng = np.random.default_rng(seed)
    tap_mask = (
        np.arange(_MAX_FILTER_WIDTH)[:, None] < np.repeat(FILTER_WIDTHS, n_filters)
    )[:, None, :]
    n_features = tap_mask.shape[2]
    # Bytes absent from the training data keep zero weights, so they don't favor any language.
    is_seen = np.bincount(windows.ravel(), minlength=256)[:, None] > 0
    initial_params = (
        rng.normal(0, 0.1, (_MAX_FILTER_WIDTH, 256, n_features)) * tap_mask * is_seen,
        np.zeros(n_features),
        rng.normal(0, 0.1, (n_features, n_labels)),
        np.zeros(n_labels),
    )
    network = Network(*(param.astype(np.float32) for param in initial_params))
    first_moments = [np.zeros_like(param) for param in network]
    second_moments = [np.zeros_like(param) for param in network]

    sample_weights = 1 / np.bincount(labels)[labels]
    batch_indices = rng.choice(
        len(labels), (steps, _TRAIN_BATCH_SIZE), p=sample_weights / sample_weights.sum()
    )
    for step, indices in enumerate(batch_indices, start=1):
        # Randomly truncate some windows to mimic the partial window at the end of a text.
        sizes = rng.integers(8, 4 * WINDOW_BYTES, (len(indices), 1))
        batch = windows[indices] * (np.arange(WINDOW_BYTES) < sizes)
        grads = compute_gradients(network, batch, labels[indices])
        grads = grads._replace(kernels=grads.kernels * tap_mask)
        learning_rate = _LEARNING_RATE * (1 - step / (steps + 1))
        learning_rate *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for param, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= learning_rate * m / (np.sqrt(v) + 1e-6)
    return network


def compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute the gradient of the mean cross-entropy loss with respect to each parameter."""
    padded = np.pad(windows, ((0, 0), (0, _MAX_FILTER_WIDTH - 1)))
    conv_output = sum(
        kernel.take(padded[:, tap : tap + WINDOW_BYTES], axis=0)
        for tap, kernel in enumerate(network.kernels)
    )
    features, logit_grads = _classify(network, conv_output.max(axis=1))
    logit_grads[np.arange(len(labels)), labels] -= 1
    logit_grads /= len(labels)
    pooled_grads = logit_grads @ network.weights.T * (features > 0)

    # Max pooling routes the gradient only to the bytes at each filter's argmax position.
    max_positions = conv_output.argmax(axis=1)
    filter_indices = np.arange(features.shape[1])
    kernel_grads = np.zeros_like(network.kernels)
    for tap, tap_grad in enumerate(kernel_grads):
        np.add.at(
            tap_grad,
            (np.take_along_axis(padded, max_positions + tap, axis=1), filter_indices),
            pooled_grads,
        )
    return Network(
        kernel_grads,
        pooled_grads.sum(axis=0),
        features.T @ logit_grads,
        logit_grads.sum(axis=0),
    )


class Classifier:
    """Inference wrapper that precomputes sums of tap pairs so each byte pair needs one lookup."""

    def __init__(self, network: Network):
        self._network = network
        self._pair_tables = [
            (even_tap[:, None] + odd_tap[None, :]).reshape(256 * 256, -1)
            for even_tap, odd_tap in zip(
                network.kernels[::2], network.kernels[1::2], strict=True
            )
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = np.full(
            (len(windows), len(self._network.filter_biases)), -np.inf, np.float32
        )
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch_slice = slice(start, start + _INFERENCE_BATCH_SIZE)
            columns = np.pad(
                windows[batch_slice].T, ((0, _MAX_FILTER_WIDTH - 1), (0, 0))
            ).astype(np.intp, order="C")
            byte_pairs = columns[:-1] << 8 | columns[1:]
            for pos in range(WINDOW_BYTES):
                conv_output = self._pair_tables[0].take(byte_pairs[pos], axis=0)
                for table, next_pairs in zip(
                    self._pair_tables[1:], byte_pairs[pos + 2 :: 2]
                ):
                    conv_output += table.take(next_pairs, axis=0)
                np.maximum(pooled[batch_slice], conv_output, out=pooled[batch_slice])
        return _classify(self._network, pooled)[1]


def _classify(network: Network, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    features = np.maximum(pooled + network.filter_biases, 0)
    logits = features @ network.weights + network.biases
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
