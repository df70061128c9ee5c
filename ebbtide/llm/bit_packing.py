"""Fixed-width bit packing for unsigned integers of up to 32 bits, least significant bit first."""

import numpy as np

from ebbtide.llm.ragged import sliding_uint64


def min_bit_width(n_ids: int) -> int:
    """Return the minimum bit width needed to represent ``n_ids`` distinct IDs."""
    return max((n_ids - 1).bit_length(), 1)


def pack(ids: np.ndarray, bit_width: int) -> np.ndarray:
    """Pack ``ids`` into a byte array, with value ``i`` at bit offset ``i * bit_width``."""
    if int(ids.max(initial=0)) >> bit_width:
        raise ValueError(f"{ids.max()} does not fit in {bit_width} bits")
    # 64 values fill exactly ``bit_width`` words, so each lane has the same offset in every group.
    groups = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    groups.ravel()[: len(ids)] = ids
    words = np.zeros((len(groups), bit_width), "<u8")
    for lane in range(64):
        word_idx, shift = divmod(lane * bit_width, 64)
        words[:, word_idx] |= groups[:, lane] << shift
        if shift + bit_width > 64:
            words[:, word_idx + 1] |= groups[:, lane] >> (64 - shift)
    return words.ravel().view(np.uint8)[: -(-len(ids) * bit_width // 8)]


def unpack(payload: np.ndarray, bit_width: int, start: int, count: int) -> np.ndarray:
    """Unpack ``count`` values from index ``start``, reading only the required bytes."""
    start_byte, start_bit = divmod(start * bit_width, 8)
    bit_offsets = start_bit + bit_width * np.arange(count)
    words = sliding_uint64(
        payload[start_byte : start_byte + (start_bit + count * bit_width + 7) // 8]
    )
    return (
        words[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)
        & (1 << bit_width) - 1
    ).astype("<u4")
