"""Pack documents into unpadded training sequences that never cross document boundaries.

Each document is split into as many maximum-length chunks as possible, and the remainder into
power-of-two chunks: 2,348 tokens become 1024, 1024, 256, 32, 8 and 4. Each chunk is one sequence.
Sequences are bucketed by length and each batch comes from a single bucket, so no padding is
needed. See Pouransari et al., "Dataset Decomposition" (2024).

Token ids are written once, partitioned by bucket, without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.llm.corpus import select_id_and_text
from ebbtide.llm.ragged import lengths_to_offsets, to_binary
from ebbtide.llm.tokenizing import load_tokenizer
from ebbtide.operators.frames import broadcast_if_small
from ebbtide.session import checkpoint, new_scratch_path

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, rank long, ids binary"
)


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 1024,
    batch_tokens: int = 1 << 19,
    output_dir: str | None = None,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and return one row per chunk.

    ``doc_id``, ``start``, ``length`` and ``doc_tokens`` locate the chunk in its document, and
    ``ids`` holds its token ids as little-endian uint32 values. ``sequence_id`` is contiguous from
    0, ordered by descending length and then by input order. ``offset`` within the sequence is
    always 0. Sequences with the same ``length`` and ``batch`` total ``batch_tokens`` tokens,
    except in the last batch of a bucket. Buckets are written to ``output_dir``, which must not
    exist yet and defaults to a new path in the session's shared scratch directory.

    Null or empty text encodes to just ``end_id``. Rows with null or duplicate ids are packed
    normally. Other columns are ignored. Empty input produces an empty result.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    if batch_tokens < 1 or batch_tokens % max_length:
        raise ValueError("batch_tokens must be a multiple of max_length")
    spark = docs.sparkSession
    tokenizer = load_tokenizer(spark, tokenizer_path, end_id)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _chunk_partition(tokenizer.encode_batches(batches), max_length)

    output_dir = output_dir or new_scratch_path(spark)
    (
        select_id_and_text(docs)
        .mapInArrow(tokenize_and_chunk, _PIECE_SCHEMA)
        .withColumn("part", F.spark_partition_id())
        .write.parquet(output_dir, partitionBy="length", compression="zstd")
    )
    chunks = spark.read.schema(f"{_PIECE_SCHEMA}, part int").parquet(output_dir)
    sequence_offsets = F.col("before")[F.col("length")]
    index_in_bucket = sequence_offsets["in_bucket"] + F.col("rank")
    return chunks.join(
        broadcast_if_small(_compute_sequence_offsets(chunks)), "part"
    ).select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        (sequence_offsets["in_all"] + F.col("rank")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        F.call_function(
            "div", index_in_bucket * F.col("length"), F.lit(batch_tokens)
        ).alias("batch"),
        "ids",
    )


def split_power_of_two_chunks(
    doc_tokens: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's document index and length, longest first within each document."""
    lengths = max_length >> np.arange(max_length.bit_length())
    counts = doc_tokens[:, None] // lengths
    counts[:, 1:] &= 1
    doc_indices, length_indices = np.divmod(
        np.repeat(np.arange(counts.size), counts.ravel()), len(lengths)
    )
    return doc_indices, lengths[length_indices]


def _chunk_partition(
    encoded_batches: Iterator[tuple], max_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of chunks, with ``rank`` numbering same-length chunks within the partition."""
    counts_by_length: dict[int, int] = {}
    for doc_ids, token_ids, doc_offsets in encoded_batches:
        doc_tokens = np.diff(doc_offsets)
        doc_indices, lengths = split_power_of_two_chunks(doc_tokens, max_length)
        offsets = lengths_to_offsets(lengths)
        ranks = np.empty_like(lengths)
        for length, count in zip(*np.unique(lengths, return_counts=True)):
            ranks[lengths == length] = counts_by_length.get(length, 0) + np.arange(
                count
            )
            counts_by_length[length] = counts_by_length.get(length, 0) + count
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "start": offsets[:-1] - doc_offsets[doc_indices],
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "rank": ranks,
                "ids": to_binary(token_ids, offsets),
            }
        )


def _compute_sequence_offsets(chunks: DataFrame) -> DataFrame:
    """For each partition, map chunk length to its starting index in the bucket and overall.

    The window functions process only one row per partition and bucket.
    """

    def count_preceding(window):
        return F.sum("count").over(window) - F.col("count")

    offsets = F.struct(
        count_preceding(Window.partitionBy("length").orderBy("part")).alias(
            "in_bucket"
        ),
        count_preceding(Window.orderBy(F.desc("length"), "part")).alias("in_all"),
    )
    return checkpoint(
        chunks.groupBy("length", "part")
        .count()
        .select("part", F.struct("length", offsets).alias("entry"))
        .groupBy("part")
        .agg(F.map_from_entries(F.collect_list("entry")).alias("before"))
    )
