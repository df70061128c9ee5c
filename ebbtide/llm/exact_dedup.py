"""Exact deduplication that shuffles a few bytes per document instead of the full text.

1. Each text is hashed to a short fingerprint, and each fingerprint range is assigned to a reducer
   (the ``owner`` column).
2. Each partition sorts its fingerprints and sends them, Golomb-coded, to their reducers.
3. The reducer responds with a bitmap of the fingerprints that another partition also sent.
4. These, plus fingerprints repeated within a partition, are the duplicate candidates. Only texts
   with a candidate fingerprint are shuffled and compared byte for byte.

See Sanders, Schlag and Müller, "Communication Efficient Algorithms for Fundamental Big Data
Problems" (2013). However many copies a text has, its reducer receives one entry per partition.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.corpus import (
    select_id_and_text,
    get_shuffle_partitions,
    text_bytes,
    wrap_in_struct,
)
from ebbtide.llm.golomb import optimal_bit_width, decode_lists, encode_lists
from ebbtide.llm.ragged import (
    ArrowColumn,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    to_binary,
)
from ebbtide.operators.frames import union_by_name
from ebbtide.session import checkpoint


@dataclass(frozen=True)
class ExchangeSettings:
    """Tuning options for shuffle size and memory use. They do not affect the result.

    About one in ``sparsity`` unique texts is a false positive. Each sender or reducer holds about
    ``task_fingerprints`` fingerprints at a time. Candidates are broadcast as a bitmap of at most
    ``filter_words`` 64-bit words, with larger fingerprints wrapping around. A denser bitmap causes
    more unique texts to be compared unnecessarily.
    """

    sparsity: int = 1024
    task_fingerprints: int = 1 << 20
    filter_words: int = 1 << 22


def find_exact_duplicates(
    docs_df: DataFrame, settings: ExchangeSettings = ExchangeSettings()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Among identical texts, the row with the largest ID is kept, with null IDs sorting lowest. If
    several rows tie, exactly one is kept. Null text is treated as an empty string. Other columns
    are ignored, and empty input produces an empty result.
    """
    flagged_df = checkpoint(
        _flag_duplicate_candidates(select_id_and_text(docs_df), settings).select(
            "doc_id",
            F.sha2("text", 256).alias("text_sha256"),
            F.when(F.col("suspect"), F.col("text")).alias("text"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    candidates_df = flagged_df.filter("text IS NOT NULL")
    # Checkpoint so that the join below shuffles both sides, which lets skewed groups be split.
    groups_df = checkpoint(
        candidates_df.groupBy("text_sha256", "text").agg(
            F.max(F.struct("doc_id", "row")).alias("keeper"),
            F.count("*").alias("group_size"),
        )
    )
    verified_df = candidates_df.join(groups_df, ["text_sha256", "text"]).selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "row = keeper.row AS kept",
        "text_sha256",
    )
    unique_df = flagged_df.filter("text IS NULL").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "text_sha256"
    )
    return union_by_name([unique_df, verified_df])


def drop_exact_duplicates(
    docs_df: DataFrame, settings: ExchangeSettings = ExchangeSettings()
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    flagged_df = _flag_duplicate_candidates(
        wrap_in_struct(docs_df).withColumn("text", text_bytes("doc.text")), settings
    )
    # The text is already the shuffle key, so the struct only needs to record whether it is null.
    stripped_doc = F.col("doc").withField("text", F.substring("doc.text", 0, 0))
    restored_doc = F.col("doc").withField(
        "text", F.concat("doc.text", F.col("text").cast("string"))
    )
    deduplicated_df = (
        flagged_df.filter("suspect")
        .groupBy("text")
        .agg(
            F.max_by(
                stripped_doc, F.struct("doc.doc_id", stripped_doc.cast("string"))
            ).alias("doc")
        )
        .select(restored_doc.alias("doc"))
    )
    return (
        flagged_df.filter("NOT suspect")
        .select("doc")
        .union(deduplicated_df)
        .select("doc.*")
    )


def find_duplicate_fingerprints(
    fingerprints_df: DataFrame, n_reducers: int, range_size: int, chunk_size: int
) -> DataFrame:
    """Return each duplicated fingerprint at least once; a reducer covers ``range_size`` values."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_fingerprint_chunks(batches, chunk_size):
            yield _encode_messages(chunk, n_reducers, range_size)

    # Checkpoint to keep message IDs stable, so responses still match if an executor is lost.
    messages_df = checkpoint(
        fingerprints_df.mapInArrow(
            encode_partition,
            "owner long, count long, width long, code binary, held_twice binary",
        ).withColumn("message", F.monotonically_increasing_id())
    )
    responses_df = (
        messages_df.drop("held_twice")
        .groupBy("owner")
        .applyInArrow(_flag_duplicate_fingerprints, "message long, sent_twice binary")
    )

    def extract_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch["count"].to_numpy()
            fingerprints = _decode_messages(batch) + np.repeat(
                batch["owner"].to_numpy() * range_size, counts
            )
            is_duplicate = _unpack_bitmaps(
                batch["held_twice"], counts
            ) | _unpack_bitmaps(batch["sent_twice"], counts)
            yield pa.record_batch({"fingerprint": fingerprints[is_duplicate]})

    return messages_df.join(responses_df, "message").mapInArrow(
        extract_duplicates, "fingerprint long"
    )


def _flag_duplicate_candidates(df: DataFrame, settings: ExchangeSettings) -> DataFrame:
    """Add a ``suspect`` flag that is true for every duplicated ``text``, plus false positives."""
    n_rows = df.count()
    n_reducers = max(
        get_shuffle_partitions(df.sparkSession),
        n_rows // settings.task_fingerprints + 1,
    )
    range_size = (n_rows // n_reducers + 1) * settings.sparsity
    df = df.withColumn(
        "fingerprint", F.pmod(F.xxhash64("text"), F.lit(n_reducers * range_size))
    )
    candidates_df = find_duplicate_fingerprints(
        df.select("fingerprint"), n_reducers, range_size, settings.task_fingerprints
    )
    word, mask = _filter_word_and_mask(settings.filter_words)
    bitmap_df = checkpoint(
        candidates_df.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits"))
    )
    return (
        df.join(F.broadcast(bitmap_df), word == F.col("word"), "left")
        .withColumn("suspect", F.coalesce("bits", F.lit(0)).bitwiseAND(mask) != 0)
        .drop("fingerprint", "word", "bits")
    )


def _filter_word_and_mask(n_words: int) -> tuple[Column, Column]:
    word = F.shiftright("fingerprint", 6) % n_words
    return word, F.expr("shiftleft(1L, CAST(fingerprint % 64 AS int))")


def _iter_fingerprint_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[np.ndarray]:
    """Yield a partition's fingerprints in chunks of about ``chunk_size``."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch.column(0).to_numpy())
        n_buffered += len(batch)
        if n_buffered >= chunk_size:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def _encode_messages(
    fingerprints: np.ndarray, n_reducers: int, range_size: int
) -> pa.RecordBatch:
    distinct, frequencies = np.unique(fingerprints, return_counts=True)
    reducer_ids, values = np.divmod(distinct, range_size)
    offsets = run_offsets(reducer_ids)
    counts = np.diff(offsets)
    width = optimal_bit_width(n_reducers * range_size, len(distinct))
    return pa.record_batch(
        {
            "owner": reducer_ids[offsets[:-1]],
            "count": counts,
            "width": np.full_like(counts, width),
            "code": to_binary(*encode_lists(values, offsets, width)),
            "held_twice": _pack_bitmaps(frequencies > 1, counts),
        }
    )


def _flag_duplicate_fingerprints(messages: pa.Table) -> pa.Table:
    _, inverse, sender_counts = np.unique(
        _decode_messages(messages), return_inverse=True, return_counts=True
    )
    bitmaps = _pack_bitmaps(sender_counts[inverse] > 1, messages["count"].to_numpy())
    return pa.table({"message": messages["message"], "sent_twice": bitmaps})


def _decode_messages(messages: pa.Table | pa.RecordBatch) -> np.ndarray:
    counts = messages["count"].to_numpy()
    widths = messages["width"].to_numpy()
    return decode_lists(*from_binary(messages["code"]), counts, widths)


def _pack_bitmaps(flags: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = lengths_to_offsets((counts + 7) // 8)
    bits = np.zeros(8 * offsets[-1], bool)
    bits[concat_ranges(8 * offsets[:-1], counts)] = flags
    return to_binary(np.packbits(bits), offsets)


def _unpack_bitmaps(bitmaps: ArrowColumn, counts: np.ndarray) -> np.ndarray:
    data, offsets = from_binary(bitmaps)
    return np.unpackbits(data).view(bool)[concat_ranges(8 * offsets[:-1], counts)]
