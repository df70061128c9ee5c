"""Vectorized splitting and hashing of texts stored in a single UTF-8 byte array.

Words are delimited by ASCII whitespace: the space and the controls from tab to carriage return.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ebbtide.llm.ragged import (
    ArrowColumn,
    sliding_uint64,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    iter_row_groups,
)

# Texts are processed in chunks of this size to bound the memory used by temporary arrays.
CHUNK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


class Spans(NamedTuple):
    """Byte ranges, such as words or lines; ``offsets`` delimits the spans of each text."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


class Texts(NamedTuple):
    """A batch of texts stored as concatenated bytes and their offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: ArrowColumn) -> "Texts":
        """Create a batch from an Arrow column, which must not contain nulls."""
        return cls(*from_binary(column))

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def chunks(self, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[slice, "Texts"]]:
        """Yield ``(row_slice, texts)`` chunks of about ``chunk_bytes``, never splitting a text."""
        for start, end in iter_row_groups(self.offsets, chunk_bytes):
            offsets = self.offsets[start : end + 1]
            yield slice(start, end), Texts(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data | is_upper.view(np.uint8) * np.uint8(32), self.offsets)

    def words(self) -> Spans:
        """Return the spans of all words, in order."""
        is_word_byte = ~is_space(self.data)
        is_boundary = np.ones(len(is_word_byte) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        lengths = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1 - starts
        return Spans(starts, lengths, np.searchsorted(starts, self.offsets))

    def lines(self) -> Spans:
        """Return the spans of all non-empty lines, in order, excluding the trailing newline."""
        newlines = np.flatnonzero(self.data == ord("\n"))
        boundaries = np.unique(np.concatenate((self.offsets, newlines, newlines + 1)))
        is_line = self.data[boundaries[:-1]] != ord("\n")
        starts = boundaries[:-1][is_line]
        return Spans(
            starts, np.diff(boundaries)[is_line], np.searchsorted(starts, self.offsets)
        )

    def hashes(self, spans: Spans | None = None) -> np.ndarray:
        """Return a 64-bit hash of each full span, or of each text if ``spans`` is None."""
        starts, lengths = (
            (self.offsets[:-1], self.lengths) if spans is None else spans[:2]
        )
        n_blocks = np.maximum((lengths + 7) >> 3, 1)
        block_offsets = 8 * concat_ranges(0, n_blocks)
        remaining_bytes = np.repeat(lengths, n_blocks) - block_offsets
        blocks = sliding_uint64(self.data)[np.repeat(starts, n_blocks) + block_offsets]
        blocks &= _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return np.add.reduceat(
            salted_hash(blocks, remaining_bytes), lengths_to_offsets(n_blocks)[:-1]
        )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of ASCII whitespace bytes."""
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)


def salted_hash(values: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Return a salted 64-bit hash of each unsigned value."""
    mixed = values + np.atleast_1d(salt).astype(np.uint64) * _GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes at each position, zero-padding the end."""
    padded = np.concatenate((hashes, np.zeros(width - 1, np.uint64)))
    windows = hashes.copy()
    for shift in range(1, width):
        windows *= _GAMMA
        windows += padded[shift : shift + len(hashes)]
    return windows
