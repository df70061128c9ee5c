"""Vectorized Golomb coding for batches of sorted integer lists.

Each list is delta-encoded. The divisor is a power of two, ``2 ** width`` (Golomb-Rice coding). The
remainders of all deltas are stored first, in ``width`` bits each, followed by their quotients in
unary. Storing them separately lets NumPy decode without looping over the deltas.
"""

import numpy as np

from ebbtide.llm.ragged import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
)


def optimal_bit_width(universe_size: int, count: int) -> int:
    """Return the remainder width for ``count`` values spread evenly in ``range(universe_size)``."""
    return max((universe_size // max(count, 1)).bit_length() - 1, 0)


def encode_lists(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ascending lists of non-negative integers; return the bytes and per-list offsets."""
    counts = np.diff(offsets)
    list_ids = offsets_to_row_indices(offsets)
    positions = concat_ranges(0, counts)
    deltas = np.where(positions == 0, values, np.diff(values, prepend=0))
    unary_lengths = (deltas >> width) + 1
    code_offsets = lengths_to_offsets(
        (counts * width + row_sums(unary_lengths, offsets) + 7) // 8
    )
    starts = 8 * code_offsets[list_ids]

    bits = np.zeros(8 * code_offsets[-1], np.uint8)
    for bit in range(width):
        bits[starts + positions * width + bit] = deltas >> bit & 1
    bits[
        starts + counts[list_ids] * width + _cumsum_per_list(unary_lengths, offsets) - 1
    ] = 1
    return np.packbits(bits), code_offsets


def decode_lists(
    codes: np.ndarray, code_offsets: np.ndarray, counts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Decode all lists into one flat array; each list has its own count and width."""
    offsets = lengths_to_offsets(counts)
    positions = concat_ranges(0, counts)
    list_ids = offsets_to_row_indices(offsets)
    starts = 8 * code_offsets[list_ids]
    width = widths[list_ids].astype(np.int64)

    bits = np.unpackbits(codes)
    remainders = np.zeros(len(list_ids), np.int64)
    for bit in range(widths.max(initial=0)):
        active = np.flatnonzero(width > bit)
        bit_indices = starts[active] + positions[active] * width[active] + bit
        remainders[active] |= bits[bit_indices].astype(np.int64) << bit
        bits[bit_indices] = 0
    unary_ends = np.flatnonzero(bits) + 1
    unary_starts = np.where(
        positions == 0, starts + counts[list_ids] * width, np.roll(unary_ends, 1)
    )
    return _cumsum_per_list(
        (unary_ends - unary_starts - 1) << width | remainders, offsets
    )


def _cumsum_per_list(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    prefix_sums = lengths_to_offsets(values)
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
