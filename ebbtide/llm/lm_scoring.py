"""Document likelihood scoring with a context-mixing model and a unigram word model.

Both models are fitted on all training documents after ASCII lowercasing. For the mixing model, the
cost of each distinct byte window is computed once (``compute_window_costs``). Document blocks then
look up word counts and window costs in tables that grow with the corpus. The models are frozen
before scoring, so a score is independent of other held-out texts and of row order.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.context_mixing import MixingSettings, build_context_windows
from ebbtide.llm.corpus import text_bytes
from ebbtide.llm.counting import Lookup, map_with_corpus_counts
from ebbtide.llm.ragged import lengths_to_offsets, row_sums, to_binary
from ebbtide.llm.texts import Texts, is_space
from ebbtide.llm.window_costs import compute_window_costs
from ebbtide.operators.frames import sum_or_zero
from ebbtide.session import checkpoint


def score_documents(
    docs: DataFrame, held_out: Column, settings: MixingSettings = MixingSettings()
) -> DataFrame:
    """Score each full ``text`` with models trained on rows where ``held_out`` is false or null.

    The word model tokenizes a text into words plus one end-of-text token. ``n_tokens`` counts
    these tokens, ``n_known`` those seen in training, and ``train_tokens`` all training tokens.
    ``base_score`` is the word model's log10 probability, with add-one smoothing and one reserved
    unknown token. ``score`` is the mixing model's log10 probability of the bytes and end-of-text
    marker, and ``bits_per_byte`` is the equivalent cost in bits per predicted byte.

    Null text is treated as empty and has only the end-of-text token. All rows are counted and
    returned, regardless of id or duplicates. Without training rows, every token has probability 1
    and every byte costs 8 bits. Other columns are ignored. Empty input produces an empty result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        text_bytes().alias("text"),
    )
    get_lookup_keys = partial(_distinct_windows, history=settings.history)
    cost_lookup = Lookup(compute_window_costs(texts, settings), get_lookup_keys)
    block_factory = partial(_ScoringBlock, history=settings.history)
    schema = """
        doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double,
        n_credited long, n_bytes long, bits double
    """
    scored = checkpoint(
        map_with_corpus_counts(
            texts, block_factory, "binary", schema, lookup=cost_lookup
        )
    )
    train_tokens, vocab_size = scored.select(
        sum_or_zero(F.when(~F.col("held_out"), F.col("n_tokens"))),
        sum_or_zero("n_credited"),
    ).first()
    log_total = F.log10(F.lit(train_tokens + vocab_size + 1))
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * log_total).alias("base_score"),
        (-F.col("bits") * F.log10(F.lit(2))).alias("score"),
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _distinct_windows(rows: pa.Table, history: int) -> np.ndarray:
    chunks = (
        build_context_windows(texts.lowered(), history)
        for _, texts in Texts.of(rows["text"]).chunks()
    )
    distinct = pa.chunked_array(pc.unique(windows) for windows, _ in chunks).unique()
    pa.default_memory_pool().release_unused()
    return distinct.to_numpy().view(np.int64)


def _tokens(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """Return word tokens and per-text offsets, with an empty token marking the end of each text."""
    words = texts.words()
    lengths = np.insert(words.lengths, words.offsets[1:], 0)
    tokens = to_binary(texts.data[~is_space(texts.data)], lengths_to_offsets(lengths))
    return tokens, words.offsets + np.arange(len(words.offsets))


class _OccurrenceIndex:
    """Dictionary-encoded index of the items (tokens or windows) in each text."""

    def __init__(self, chunks: Iterator[tuple[pa.Array | np.ndarray, np.ndarray]]):
        encoded = [(pc.dictionary_encode(items), offsets) for items, offsets in chunks]
        merged = pa.concat_arrays(
            [items.dictionary for items, _ in encoded]
        ).dictionary_encode()
        split_points = lengths_to_offsets(
            [len(items.dictionary) for items, _ in encoded]
        )[1:-1]
        self.distinct = merged.dictionary
        self.lengths = np.concatenate([np.diff(offsets) for _, offsets in encoded])
        index_maps = np.split(merged.indices.to_numpy(), split_points)
        self._chunks = [
            (index_map, items.indices.to_numpy(), offsets)
            for index_map, (items, offsets) in zip(index_maps, encoded)
        ]
        # Otherwise the allocator retains the hash tables' memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()

    def counts(self, text_mask: np.ndarray) -> np.ndarray:
        """Count occurrences of each distinct item in the texts selected by ``text_mask``."""
        items = np.concatenate(
            [index_map[indices] for index_map, indices, _ in self._chunks]
        )
        return np.bincount(
            items[np.repeat(text_mask, self.lengths)], minlength=len(self.distinct)
        )

    def sums(self, values: np.ndarray, dtype: type) -> np.ndarray:
        """Sum item values per text, given one value for each distinct item."""
        return np.concatenate(
            [
                row_sums(values[index_map][indices], offsets, dtype)
                for index_map, indices, offsets in self._chunks
            ]
        )


class _ScoringBlock:
    """Tokenizes a block of documents and scores it once corpus-wide counts are available."""

    def __init__(self, rows: pa.Table, n_owners: int, history: int):
        self._rows = rows
        self._history = history
        self._texts = [texts.lowered() for _, texts in Texts.of(rows["text"]).chunks()]
        self._tokens = _OccurrenceIndex(map(_tokens, self._texts))

        words = self._tokens.distinct
        hashes = Texts.of(words).hashes()
        sort_table = pa.table(
            {"owner": hashes % n_owners, "hash": hashes, "word": words}
        )
        sort_keys = [(name, "ascending") for name in sort_table.column_names]
        self._order = pc.sort_indices(sort_table, sort_keys).to_numpy()
        self.owners = hashes[self._order] % n_owners
        self.keys = words.take(self._order)

    @property
    def counts(self) -> np.ndarray:
        """Occurrence count of each key in the block's training texts."""
        return self._tokens.counts(~self._rows["held_out"].to_numpy())[self._order]

    def result(
        self,
        corpus_counts: np.ndarray,
        n_credited: int,
        lookup_costs: Callable[[np.ndarray], np.ndarray],
    ) -> pa.Table:
        """Return the per-document aggregates used to compute the final scores."""
        counts = np.empty_like(corpus_counts)
        counts[self._order] = corpus_counts
        windows = _OccurrenceIndex(
            build_context_windows(texts, self._history) for texts in self._texts
        )
        costs = lookup_costs(windows.distinct.to_numpy().view(np.int64))
        return pa.table(
            {
                "doc_id": self._rows["doc_id"],
                "held_out": self._rows["held_out"],
                "n_tokens": self._tokens.lengths,
                "n_known": self._tokens.sums(counts > 0, np.int64),
                "log_counts": self._tokens.sums(np.log10(counts + 1), np.float64),
                "n_credited": n_credited * (np.arange(len(self._rows)) == 0),
                "n_bytes": windows.lengths,
                "bits": windows.sums(costs, np.float64),
            }
        )
