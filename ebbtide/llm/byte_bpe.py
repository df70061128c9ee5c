"""Byte-level BPE encoding, decoding and incremental re-encoding using a rank file.

Text is pre-tokenized with a regex, and each match is encoded with a ``PrefixTable``. Each task
encodes unseen matches in sorted order so consecutive matches reuse the entries for their common
prefix. No shuffle is required, and there are no special tokens. Letter and digit classes follow
the Unicode version used by both ``tokenizers`` and ``tiktoken``.

All functions treat null text and null token ID lists as empty, return one row per input row
regardless of ``doc_id``, ignore extra columns, and return an empty result for empty input.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import Replace

from ebbtide.llm.corpus import broadcast_file, select_id_and_text
from ebbtide.llm.fragments import SPLIT_PATTERN, FragmentEncoder, fragment_offsets
from ebbtide.llm.prefix_table import PrefixTable, parse_ranks
from ebbtide.llm.ragged import from_binary, from_lists, to_binary, to_lists
from ebbtide.llm.texts import Texts

_ENCODED_SCHEMA = "doc_id long, ids array<int>"
# U+FFFF is permanently reserved, so it is unassigned in every Unicode version.
_NONCHARACTER = "\uffff"


def encode(
    docs_df: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each document's full ``text`` and return ``doc_id`` and ``ids``."""
    ranks_bc = _broadcast_ranks(docs_df, ranks_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return Codec(ranks_bc.value, pattern).encode_batches(batches)

    return select_id_and_text(docs_df).mapInArrow(encode_partition, _ENCODED_SCHEMA)


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids`` and return ``doc_id`` and ``decoded`` bytes. Unknown IDs fail the job."""
    ranks_bc = _broadcast_ranks(encoded_df, ranks_path)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks_bc.value)
        for batch in batches:
            yield batch.set_column(1, "decoded", codec.decode(batch["ids"]))

    return encoded_df.select(*_encoded_columns()).mapInArrow(
        decode_partition, "doc_id long, decoded binary"
    )


def encode_and_decode(
    docs_df: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``ids`` and ``decoded`` bytes."""
    ranks_bc = _broadcast_ranks(docs_df, ranks_path)

    def round_trip_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks_bc.value, pattern)
        for batch in codec.encode_batches(batches):
            yield batch.append_column("decoded", codec.decode(batch["ids"]))

    return select_id_and_text(docs_df).mapInArrow(
        round_trip_partition, f"{_ENCODED_SCHEMA}, decoded binary"
    )


def apply_edits(edits_df: DataFrame, ranks_path: str) -> DataFrame:
    """Return ``doc_id`` and ``ids`` after each edit, re-encoding only the affected fragments.

    ``edits_df`` has the output columns of ``encode`` (using its default pattern) plus an edit that
    replaces ``length`` characters at zero-based ``start`` with ``replacement``. A null start
    appends, a null length inserts, and a null replacement deletes. Ranges are clamped to the text.
    """
    ranks_bc = _broadcast_ranks(edits_df, ranks_path)

    def edit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks_bc.value)
        for batch in batches:
            values, offsets = from_lists(batch["ids"])
            edit_args = (column.to_pylist() for column in batch.columns[2:])
            edited_ids = map(
                codec.edit, np.split(values.to_numpy(), offsets[1:-1]), *edit_args
            )
            ids = pa.array(edited_ids, pa.list_(pa.int32()))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    length = F.greatest("length", F.lit(0))
    replacement = F.coalesce("replacement", F.lit(""))
    return edits_df.select(
        *_encoded_columns(), "start", length, replacement
    ).mapInArrow(edit_partition, _ENCODED_SCHEMA)


class Codec:
    """Per-task BPE encoder and decoder that holds the vocabulary and prefix table."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self._ranks = parse_ranks(rank_file)
        self._pattern = regex.compile(pattern)
        self._table = PrefixTable(self._ranks)
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )

    def encode(self, strings: list[str]) -> pa.Array:
        """Encode each string to token IDs. A match found in the vocabulary is a single token."""
        matches = self._split(strings)
        ids_by_match = {}
        for match in sorted(set(chain.from_iterable(matches))):
            if (match_bytes := match.encode()) in self._ranks:
                ids_by_match[match] = [self._ranks[match_bytes]]
            else:
                self._table.assign(match_bytes)
                ids_by_match[match] = self._table.ids()
        id_lists = (
            [token_id for match in row for token_id in ids_by_match[match]]
            for row in matches
        )
        return pa.array(id_lists, pa.list_(pa.int32()))

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Encode ``(doc_id, text)`` batches into ``(doc_id, ids)`` batches."""
        encoder = FragmentEncoder(
            self.encode, may_cut=self._pattern.pattern == SPLIT_PATTERN
        )
        for doc_ids, ids, offsets in encoder.encode_batches(batches):
            yield pa.record_batch({"doc_id": doc_ids, "ids": to_lists(ids, offsets)})

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        ids, offsets = from_lists(id_lists)
        data, token_offsets = self._spell(ids)
        return to_binary(data, token_offsets[offsets])

    def edit(
        self, ids: np.ndarray, start: int | None, length: int, replacement: str
    ) -> np.ndarray:
        """Return the token IDs after an edit, reusing those outside the affected fragments."""
        data, token_offsets = self._spell(ids)
        text = data.tobytes().decode()
        start = len(text) if start is None else start
        start_byte, end_byte = (
            len(text[: max(pos, 0)].encode()) for pos in (start, start + length)
        )
        # A boundary depends on the next byte and the previous two, so the edit must not touch them.
        boundaries = fragment_offsets(Texts(data, np.array([0, len(data)])))
        left = boundaries[boundaries < start_byte].max(initial=0)
        right = boundaries[boundaries >= end_byte + 2].min(initial=len(data))
        edited_bytes = (
            data[left:start_byte].tobytes()
            + replacement.encode()
            + data[end_byte:right].tobytes()
        )
        prefix_end, suffix_start = np.searchsorted(token_offsets, (left, right))
        reencoded_ids = self.encode([edited_bytes.decode()]).flatten().to_numpy()
        return np.concatenate((ids[:prefix_end], reencoded_ids, ids[suffix_start:]))

    def _split(self, strings: list[str]) -> list[list[str]]:
        """Pre-tokenize each string, treating characters unknown to ``tokenizers`` as unassigned."""
        find_matches = self._pattern.finditer
        mask_table = dict.fromkeys(
            map(ord, _find_unassigned_chars(strings)), _NONCHARACTER
        )
        if not mask_table:
            return [[match[0] for match in find_matches(string)] for string in strings]
        return [
            [
                string[match.start() : match.end()]
                for match in find_matches(string.translate(mask_table))
            ]
            for string in strings
        ]

    def _spell(self, ids: pa.Array | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        return from_binary(tokens)


def _find_unassigned_chars(strings: list[str]) -> str:
    """Return the distinct characters that are unassigned in the ``tokenizers`` Unicode tables."""
    return Replace(Regex(r"\P{Cn}+"), "").normalize_str("".join(set("".join(strings))))


def _encoded_columns() -> list:
    return [F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")]


def _broadcast_ranks(df: DataFrame, path: str) -> Broadcast:
    ranks_bc = broadcast_file(df.sparkSession, path)
    # Validate on the driver so an invalid file fails fast instead of failing in every task.
    parse_ranks(ranks_bc.value)
    return ranks_bc
