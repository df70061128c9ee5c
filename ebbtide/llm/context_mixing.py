"""A bitwise context-mixing model, as in the PAQ family of compressors.

Each bit of a byte is predicted from the preceding bits and from several contexts, each consisting
of the last ``order`` bytes. Each context is hashed to a slot that counts the zeros and ones seen
there. A mixer computes a weighted sum of the predictions' log-odds, with a gate selecting the
weights based on how often the contexts have been observed. An adaptive probability map (APM) then
corrects the mixer's systematic bias for the current bit prefix. Both are trained online. See
Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005).

A prediction depends only on a *window*: a byte and its longest context, packed into one integer
with the oldest byte least significant. Each distinct window is therefore counted, trained on and
scored only once.
"""

from dataclasses import dataclass

import numpy as np

from ebbtide.llm.ragged import sliding_uint64, lengths_to_offsets
from ebbtide.llm.texts import Texts, salted_hash

# Terminates each text and pads the context before its start. This byte never occurs in UTF-8.
END_BYTE = 0xFF

_PSEUDO_COUNT = 0.3
_MAX_LOG_ODDS = 12
_MAP_POINTS = 2 * _MAX_LOG_ODDS + 1
_EVIDENCE_LEVELS = 5
_LEARNING_RATE = 0.05
_TRAIN_BATCH_SIZE = 256
_INFERENCE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class MixingSettings:
    """Context lengths in bytes and the count table size, ``2 ** table_bits`` slots.

    A table uses 8 bytes per slot. There is one table per ``shard_windows`` distinct windows in the
    training texts.
    """

    orders: tuple[int, ...] = (0, 1, 2, 3, 4)
    table_bits: int = 22
    shard_windows: int = 1 << 17

    def __post_init__(self):
        if not self.orders or not all(0 <= order <= 7 for order in self.orders):
            raise ValueError("orders must be from 0 to 7")
        if not 8 <= self.table_bits <= 26:
            raise ValueError("table_bits must be from 8 to 26")
        if self.shard_windows < 1:
            raise ValueError("shard_windows must be positive")

    @property
    def history(self) -> int:
        """The number of context bytes preceding the target byte in a window."""
        return max(self.orders)

    @property
    def long_orders(self) -> set[int]:
        """The orders whose context counts are sharded across tables rather than replicated."""
        return {order for order in self.orders if order >= self.history - 1}


def build_context_windows(texts: Texts, history: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a window for each byte and terminator of each text, and the per-text offsets."""
    lengths = texts.lengths
    # Each text is laid out as three segments: context padding, text bytes and terminator.
    sizes = np.column_stack(
        (np.full_like(lengths, history), lengths, np.ones_like(lengths))
    )
    segment_ids = np.repeat(
        np.tile(np.arange(3, dtype=np.uint8), len(lengths)), sizes.ravel()
    )
    stream = np.full(len(segment_ids), END_BYTE, np.uint8)
    stream[segment_ids == 1] = texts.data
    windows = sliding_uint64(stream)[: len(segment_ids) - history][
        segment_ids[history:] > 0
    ]
    windows &= (1 << 8 * (history + 1)) - 1
    return windows, lengths_to_offsets(lengths + 1)


def compute_bit_contexts(
    windows: np.ndarray, settings: MixingSettings
) -> tuple[np.ndarray, ...]:
    """Return each window's 8 target bits, their prefixes (with a leading 1) and their slots."""
    flagged_bytes = (windows >> 8 * settings.history).astype(np.int32) | 256
    prefixes = flagged_bytes[:, None] >> np.arange(8, 0, -1, dtype=np.int32)
    bits = flagged_bytes[:, None] >> np.arange(7, -1, -1, dtype=np.int32) & 1
    slots = np.empty((len(settings.orders), *bits.shape), np.int32)
    for order_slots, order in zip(slots, settings.orders):
        context = windows >> 8 * (settings.history - order) & (1 << 8 * order) - 1
        base_slots = (
            salted_hash(context, order + 1) >> 64 - settings.table_bits
        ).astype(np.int32)
        np.bitwise_xor(base_slots[:, None], prefixes, out=order_slots)
    return bits.ravel(), prefixes.ravel(), slots.reshape(len(slots), -1)


class Mixer:
    """The trainable part of the model, backed by a ``table`` of zero and one counts per slot."""

    def __init__(
        self,
        table: np.ndarray,
        settings: MixingSettings,
        parameters: np.ndarray | None = None,
    ):
        self._table = table
        self._settings = settings
        n_orders = len(settings.orders)
        n_weights = n_orders * 8 * (n_orders + _EVIDENCE_LEVELS)
        if parameters is None:
            parameters = np.zeros(n_weights + 256 * _MAP_POINTS)
            parameters[:n_weights] = 1 / n_orders
        self.parameters = parameters.astype(np.float32)
        self._weights = self.parameters[:n_weights].reshape(n_orders, -1)
        self._corrections = self.parameters[n_weights:]
        self._squared_gradients = np.ones(len(parameters))

    def costs(self, windows: np.ndarray) -> np.ndarray:
        """Return the negative log-likelihood, in bits, of the last byte of each window."""
        costs = np.empty(len(windows))
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            bits, prefixes, slots = compute_bit_contexts(windows[batch], self._settings)
            _, _, logits = self._mix(
                self._table[0].take(slots), self._table[1].take(slots)
            )
            _, _, refined_logits = self._refine(logits, prefixes)
            nats = np.log1p(np.exp(np.where(bits, -refined_logits, refined_logits)))
            costs[batch] = nats.reshape(-1, 8).sum(axis=1) / np.log(2)
        return costs

    def learn(self, windows: np.ndarray, counts: np.ndarray) -> None:
        """Train for one epoch on windows that are already counted in the table.

        Frequent windows are split into several shuffled samples so that they do not dominate any
        single step. A window's total sample weight is proportional to its count.
        """
        repeats = np.ceil(counts / counts.mean()).astype(np.int64)
        sample_indices = np.repeat(np.arange(len(windows)), repeats)
        np.random.default_rng(0).shuffle(sample_indices)
        sample_weights = counts / repeats / counts.mean()
        for start in range(0, len(sample_indices), _TRAIN_BATCH_SIZE):
            batch = sample_indices[start : start + _TRAIN_BATCH_SIZE]
            self._step(windows[batch], np.repeat(sample_weights[batch], 8))

    def _step(self, windows: np.ndarray, sample_weights: np.ndarray) -> None:
        bits, prefixes, slots = compute_bit_contexts(windows, self._settings)
        # Leave-one-out: subtract each bit's own count so that it is predicted like unseen data.
        zeros = self._table[0].take(slots) - (bits == 0)
        ones = self._table[1].take(slots) - (bits == 1)
        inputs, gates, logits = self._mix(zeros, ones)
        points, upper_weight, refined_logits = self._refine(logits, prefixes)

        mixer_error = sample_weights * (bits - _sigmoid(logits))
        apm_error = sample_weights * (bits - _sigmoid(refined_logits))
        n_gates = self._weights.shape[1]
        n_points = len(self._corrections)
        gradient = np.concatenate(
            [np.bincount(gates, mixer_error * x, n_gates) for x in inputs]
            + [
                np.bincount(points, apm_error * (1 - upper_weight), n_points)
                + np.bincount(points + 1, apm_error * upper_weight, n_points)
            ]
        )
        self._squared_gradients += gradient**2
        self.parameters += _LEARNING_RATE * gradient / np.sqrt(self._squared_gradients)

    def _mix(self, zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each context's log-odds of a 1 bit, the gate indices and the mixed log-odds."""
        inputs = np.log((ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT))
        totals = zeros + ones
        evidence = np.minimum(np.log2(totals.min(axis=0) + 1) / 2, _EVIDENCE_LEVELS - 1)
        level = np.count_nonzero(totals, axis=0) + evidence.astype(np.int64)
        gates = (8 * level.reshape(-1, 8) + np.arange(8)).ravel()
        logits = (inputs * self._weights.take(gates, axis=1)).sum(axis=0)
        return inputs, gates, np.clip(logits, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)

    def _refine(
        self, logits: np.ndarray, prefixes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Interpolate the APM; return the lower index, upper weight and corrected log-odds."""
        lower_bound = np.minimum(np.floor(logits), _MAX_LOG_ODDS - 1)
        upper_weight = logits - lower_bound
        points = prefixes * _MAP_POINTS + lower_bound.astype(np.int32) + _MAX_LOG_ODDS
        lower = self._corrections.take(points)
        upper = self._corrections.take(points + 1)
        return points, upper_weight, logits + lower + upper_weight * (upper - lower)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
