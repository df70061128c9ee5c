"""Byte-pair encoding by dynamic programming over the prefixes of a byte string.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent
pair. Each prefix therefore has exactly one valid last token: the one compatible with the last
token of the preceding bytes. A table of these tokens yields the encoding of any prefix by
backtracking. It can be extended byte by byte, and earlier entries remain valid when a suffix is
replaced. See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

import base64
from itertools import pairwise
from math import inf

# Zero-length sentinel that precedes the first token of a string.
_START = -1
_PAIR_CACHE_SIZE = 500_000


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a vocabulary file with one base64-encoded token and its rank per line."""
    lines = (line.split() for line in content.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every single byte")
    return ranks


class _TokenPairCache(dict):
    """Caches, per pair of token ids, whether their concatenated bytes encode to the same pair."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()} | {_START: b""}

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= _PAIR_CACHE_SIZE:
            self.clear()
        expected = [self.tokens[rank] for rank in pair if rank != _START]
        parts = [bytes([byte]) for byte in b"".join(expected)]
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, inf) for left, right in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == inf:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        self[pair] = is_compatible = parts == expected
        return is_compatible


class PrefixTable:
    """Incremental BPE encoder that stores the last token of each prefix of a byte string."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._fit = _TokenPairCache(ranks)
        self._data = b""
        self._last = [_START]

    def append(self, suffix: bytes) -> None:
        """Append ``suffix`` to the string without recomputing existing entries."""
        self._fill(self._data + suffix)

    def assign(self, data: bytes) -> None:
        """Replace the string with ``data``, reusing the entries for their common prefix."""
        prefix_length = 0
        for old, new in zip(self._data, data):
            if old != new:
                break
            prefix_length += 1
        del self._last[prefix_length + 1 :]
        self._fill(data)

    def ids(self, length: int | None = None) -> list[int]:
        """Return the token ids for the string, or for its first ``length`` bytes."""
        last_ids, tokens = self._last, self._fit.tokens
        end = len(self._data) if length is None else length
        ids = []
        while end:
            ids.append(last_ids[end])
            end -= len(tokens[last_ids[end]])
        ids.reverse()
        return ids

    def _fill(self, data: bytes) -> None:
        self._data = data
        last_ids = self._last
        get_rank = self._ranks.get
        is_compatible = self._fit
        for end in range(len(last_ids), len(data) + 1):
            start = end - 1
            while (token := get_rank(data[start:end])) is None or not is_compatible[
                last_ids[start], token
            ]:
                start -= 1
            last_ids.append(token)
