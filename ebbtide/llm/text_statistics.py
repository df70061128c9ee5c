"""Per-document text statistics used as quality signals."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbtide.llm.corpus import text_bytes
from ebbtide.llm.ragged import offsets_to_row_indices, row_sums
from ebbtide.llm.texts import Spans, Texts, salted_hash, window_hashes

REPEAT_WINDOW = 8

# Byte values counted by each statistic. A non-ASCII character counts once, as a letter.
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_BYTE_CLASSES = {
    "word_chars": bytes(range(0x80)).translate(None, b" \t\n\v\f\r") + _UTF8_LEAD_BYTES,
    "n_symbols": b"#*$%&|<>",
    "n_letters": string.ascii_letters.encode() + _UTF8_LEAD_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
STATISTICS = (
    "n_words",
    *_BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echoes",
)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts over the full text, all 0 if the text is null or empty.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a repeated 8-gram, and ``n_echoes`` counts words
    equal to the previous word. Words and lines are compared by 64-bit hash.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    # Mark the UDF nondeterministic so Spark does not inline it into downstream filters.
    return F.arrow_udf(_compute_statistics, schema).asNondeterministic()(
        text_bytes(text)
    )


def _compute_statistics(column: pa.Array) -> pa.Array:
    counts = {name: np.zeros(len(column), np.int64) for name in STATISTICS}
    for row_slice, texts in Texts.of(column).chunks():
        for name, values in _compute_counts(texts).items():
            counts[name][row_slice] = values
    return pa.StructArray.from_arrays(counts.values(), STATISTICS)


def _compute_counts(texts: Texts) -> dict[str, np.ndarray]:
    counts = {}
    for name, byte_class in _BYTE_CLASSES.items():
        flags = texts.data.tobytes().translate(
            bytes(byte in byte_class for byte in range(256))
        )
        counts[name] = row_sums(np.frombuffer(flags, np.uint8), texts.offsets)

    words = texts.words()
    row_indices = offsets_to_row_indices(words.offsets)
    # Salt with the row index so that words only match within the same text.
    hashes = salted_hash(texts.hashes(words), row_indices)
    consecutive_dup_rows = row_indices[1:][hashes[1:] == hashes[:-1]]
    counts["n_words"] = np.diff(words.offsets)
    counts["n_echoes"] = np.bincount(
        consecutive_dup_rows, minlength=len(counts["n_words"])
    )
    counts["n_repeat_words"] = _count_repeated_words(hashes, row_indices, words.offsets)
    counts["n_lines"], counts["n_dup_lines"] = _count_lines_and_duplicates(texts, words)
    return counts


def _count_repeated_words(
    hashes: np.ndarray, row_indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    starts = np.flatnonzero(
        np.arange(len(hashes)) + REPEAT_WINDOW <= offsets[row_indices + 1]
    )
    ngrams = pa.array(window_hashes(hashes, REPEAT_WINDOW)[starts]).dictionary_encode()
    ngram_ids = ngrams.indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(hashes), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[repeated_starts + shift] = True
    return row_sums(is_covered, offsets)


def _count_lines_and_duplicates(
    texts: Texts, words: Spans
) -> tuple[np.ndarray, np.ndarray]:
    lines = texts.lines()
    first_word_indices, end_word_indices = np.searchsorted(
        words.starts, (lines.starts, lines.starts + lines.lengths)
    )
    has_word = end_word_indices > first_word_indices
    row_indices = offsets_to_row_indices(lines.offsets)[has_word]
    _, unique_indices = np.unique(
        salted_hash(texts.hashes(lines)[has_word], row_indices), return_index=True
    )
    n_lines = row_sums(has_word, lines.offsets)
    return n_lines, n_lines - np.bincount(
        row_indices[unique_indices], minlength=len(n_lines)
    )
