"""Tokenize texts through a fragment cache, so that each word is tokenized only once.

Tokenizers that pre-split on runs of letters, digits, punctuation and whitespace always start a new
match where an ASCII non-letter follows a letter, and where ASCII whitespace follows non-whitespace.
Splitting at these boundaries and encoding each fragment gives the same token IDs as encoding the
whole text. Each task caches the token IDs of the fragments it has seen.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbtide.llm.ragged import from_lists, to_binary
from ebbtide.llm.texts import Texts, is_space

# Pre-tokenization pattern for byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHUNK_BYTES = 4 << 20
_CACHE_BYTES = 32 << 20


def fragment_offsets(texts: Texts) -> np.ndarray:
    """Return the fragment offsets. Fragments are non-empty and never cross a text boundary."""
    data = texts.data
    is_letter = (data | np.uint8(32)) - np.uint8(ord("a")) < 26
    is_other_ascii = (data < 0x80) & ~is_letter
    ends_non_space = data - np.uint8(ord("!")) < 94
    # U+00C0 to U+07FF contain no whitespace. Up to U+00FF, all but U+00D7 and U+00F7 are letters.
    ends_non_space[1:] |= data[:-1] - np.uint8(0xC3) < 0xE0 - 0xC3
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | np.uint8(32) != 0xB7)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_letter[:-1] & is_other_ascii[1:]) | (
        ends_non_space[:-1] & is_space(data[1:])
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class FragmentEncoder:
    """A caching wrapper around ``encode``, which maps strings to an Arrow list array of token IDs.

    If ``may_cut`` is false, each text is treated as a single fragment.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], pa.Array],
        may_cut: bool,
        memory_bytes: int = _CACHE_BYTES,
    ):
        self._encode = encode
        self._may_cut = may_cut
        self._memory_bytes = memory_bytes
        self._forget()

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield ``doc_id``, token IDs and their offsets for each bounded-size chunk of rows."""
        for batch in batches:
            for row_slice, texts in Texts.of(batch["text"]).chunks(_CHUNK_BYTES):
                yield batch["doc_id"][row_slice], *self.encode(texts)
                # Otherwise the allocator retains the old buffers each time the cache grows.
                pa.default_memory_pool().release_unused()
        self._forget()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs and per-text offsets. Invalid UTF-8 is replaced with U+FFFD."""
        boundaries = (
            fragment_offsets(texts) if self._may_cut else np.unique(texts.offsets)
        )
        fragments = to_binary(texts.data, boundaries).dictionary_encode()
        token_ids, offsets = from_lists(
            self._look_up(fragments.dictionary).take(fragments.indices)
        )
        return token_ids.to_numpy(), offsets[np.searchsorted(boundaries, texts.offsets)]

    def _forget(self) -> None:
        self._fragments = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        pa.default_memory_pool().release_unused()

    def _look_up(self, distinct_fragments: pa.Array) -> pa.Array:
        # Frequent fragments tend to be cached early, so evict the newer half.
        while self._fragments.nbytes + self._ids.nbytes > self._memory_bytes:
            half = len(self._fragments) // 2
            self._fragments, self._ids = self._fragments[:half], self._ids[:half]

        matches = pc.index_in(self._fragments, distinct_fragments)
        cache_indices = np.full(len(distinct_fragments), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = distinct_fragments.filter(cache_indices < 0)
        if len(misses):
            cache_indices[cache_indices < 0] = len(self._fragments) + np.arange(
                len(misses)
            )
            strings = [
                x.decode(errors="replace")
                for x in misses.to_numpy(zero_copy_only=False)
            ]
            self._ids = pa.concat_arrays([self._ids, self._encode(strings)])
            self._fragments = pa.concat_arrays([self._fragments, misses])
        return self._ids.take(cache_indices)
