"""Per-document word shingle sets, pruned for use in a similarity join."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ebbtide.llm.corpus import select_id_and_text
from ebbtide.llm.counting import map_with_corpus_counts
from ebbtide.llm.ragged import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    to_binary,
    to_lists,
)
from ebbtide.llm.texts import Texts, salted_hash, window_hashes

_SCHEMA = """
    doc_id long, size long, fingerprint binary,
    shingles array<long>, frequencies array<long>, centrality double
"""


def build_shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return one row per document with the ``size`` of its set of ``width``-word shingles.

    A shingle unique to one document cannot appear in an intersection, so a document can reach
    ``percent`` similarity only if at least that percentage of its shingles is shared. Only these
    candidates get a set ``fingerprint``. At least one document per fingerprint also has:

    - ``shingles``: hashes of its shared shingles, rarest first in a globally consistent order;
    - ``frequencies``: the approximate document frequency of each, never an underestimate;
    - ``centrality``: the mean frequency over the set, which is highest for the original among
      edited copies.
    """
    block_factory = partial(_ShingleBlock, width=width, percent=percent)
    return map_with_corpus_counts(
        select_id_and_text(docs), block_factory, "int", _SCHEMA
    )


def distinct_shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes and the count per text."""
    words = texts.words()
    n_words = np.diff(words.offsets)
    # Zero-pad between texts so a text shorter than the width yields one shingle of all its words.
    starts = lengths_to_offsets(n_words + width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = texts.lowered().hashes(words)
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    hashes = salted_hash(
        window_hashes(padded, width)[concat_ranges(starts[:-1], counts)], 0
    )

    offsets = lengths_to_offsets(counts)
    for row in np.split(hashes, offsets[1:-1]):
        row.sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[offsets] = True
    return hashes[is_new[:-1]], row_sums(is_new[:-1], offsets)


class _ShingleBlock:
    """Shingle sets for one block of documents.

    Shingles are counted by owner partition and the low 32 hash bits. Collisions merge counts, which
    can only make a shingle appear shared or more frequent; the sets retain all 64 bits.
    """

    def __init__(self, rows: pa.Table, n_owners: int, width: int, percent: int):
        chunks = [
            distinct_shingles(texts, width)
            for _, texts in Texts.of(rows["text"]).chunks()
        ]
        self._hashes, self._sizes = map(np.concatenate, zip(*chunks))
        self._ids = rows["doc_id"]
        self._percent = percent
        self._codes = (self._hashes >> 32) % n_owners << 32 | self._hashes & 0xFFFFFFFF
        sorted_codes = np.sort(self._codes)
        run_bounds = run_offsets(sorted_codes)
        self._distinct = sorted_codes[run_bounds[:-1]]
        self.owners = (self._distinct >> 32).astype(np.int32)
        self.keys = pa.array(self._distinct.astype(np.uint32).view(np.int32))
        self.counts = np.diff(run_bounds)

    def result(self, corpus_counts: np.ndarray, n_credited: int) -> pa.Table:
        """Return the ``build_shingle_sets`` output rows for this block."""
        sizes = self._sizes
        offsets = lengths_to_offsets(self._sizes)
        frequencies = self._frequencies(corpus_counts)
        n_shared = row_sums(frequencies > 1, offsets)
        is_candidate = (100 * n_shared >= self._percent * sizes) & (sizes > 0)
        is_candidate &= self._ids.is_valid().to_numpy()

        hash_sums = [
            row_sums(salted_hash(self._hashes, salt), offsets, np.uint64)
            for salt in (1, 2)
        ]
        fingerprints = np.column_stack(hash_sums)
        _, first_indices = np.unique(
            fingerprints[is_candidate], axis=0, return_index=True
        )
        is_representative = np.zeros(len(sizes), bool)
        is_representative[np.flatnonzero(is_candidate)[first_indices]] = True

        shared_indices = np.flatnonzero(
            np.repeat(is_representative, sizes) & (frequencies > 1)
        )
        list_offsets = lengths_to_offsets(n_shared * is_representative)
        shared_indices = shared_indices[
            np.lexsort(
                (
                    self._hashes[shared_indices],
                    frequencies[shared_indices],
                    offsets_to_row_indices(list_offsets),
                )
            )
        ]
        fingerprints = to_binary(fingerprints.ravel(), 2 * np.arange(len(offsets)))
        return pa.table(
            {
                "doc_id": self._ids,
                "size": sizes,
                "fingerprint": pc.if_else(is_candidate, fingerprints, None),
                "shingles": to_lists(
                    self._hashes[shared_indices].view(np.int64), list_offsets
                ),
                "frequencies": to_lists(frequencies[shared_indices], list_offsets),
                "centrality": row_sums(frequencies, offsets) / np.maximum(sizes, 1),
            }
        )

    def _frequencies(self, corpus_counts: np.ndarray) -> np.ndarray:
        is_shared = corpus_counts > 1
        indices = pc.index_in(
            self._codes, pa.array(self._distinct[is_shared])
        ).fill_null(-1)
        return np.append(corpus_counts[is_shared], 1)[indices.to_numpy()]
