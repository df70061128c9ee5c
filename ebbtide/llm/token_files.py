"""Store a corpus as a single bit-packed stream of token ids with random access.

Documents are ordered by ascending ``doc_id``. The output directory holds two Parquet tables, so
Spark handles the commits and any file system can be used:

``blocks``
    One row per block of whole documents. ``payload`` packs the token ids at ``bits`` bits each,
    the minimum for the vocabulary. ``offset`` is the block's token offset within its ``shard``.
    ``doc_ids`` and ``lengths`` list the documents, from ``first_doc_id`` to ``last_doc_id``.
``shards``
    One row per shard, with its token count and its offset in the stream, ``shard_start``. This
    table is written last, so a directory without it is incomplete.

Readers return token ids as a binary column of little-endian unsigned 32-bit integers, ready for
``numpy.frombuffer(ids, "<u4")``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.llm.bit_packing import min_bit_width, pack, unpack
from ebbtide.llm.corpus import estimate_num_partitions, select_id_and_text
from ebbtide.llm.ragged import lengths_to_offsets, iter_row_groups, to_binary, to_lists
from ebbtide.llm.tokenizing import load_tokenizer
from ebbtide.operators.frames import broadcast_if_small

BLOCK_TOKENS = 1 << 16
SHARD_TEXT_BYTES = 64 << 20
# Reading a single block requires reading its whole Parquet row group.
_ROW_GROUP_BYTES = 16 << 20

_BLOCK_SCHEMA = """
    offset long, n_tokens long, bits long, first_doc_id long, last_doc_id long,
    doc_ids array<long>, lengths array<long>, payload binary
"""


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the stream to a new directory.

    A null or empty text encodes to just ``end_id``. Rows with a null id sort first, and rows with
    duplicate ids are all written, ordered by text hash. Other columns are ignored, and empty input
    reads back as empty. Fails if the output already exists.
    """
    spark = docs.sparkSession
    tokenizer = load_tokenizer(spark, tokenizer_path, end_id)
    bit_width = min_bit_width(tokenizer.n_ids)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_written = 0
        for doc_ids, ids, offsets in tokenizer.encode_batches(batches):
            for start, end in iter_row_groups(offsets, block_tokens):
                bounds = offsets[start : end + 1]
                yield _build_block(
                    n_written + bounds[0],
                    doc_ids[start:end],
                    ids[bounds[0] : bounds[-1]],
                    bounds,
                    bit_width,
                )
            n_written += len(ids)

    texts = select_id_and_text(docs)
    n_shards = estimate_num_partitions(
        texts, shard_text_bytes, spark.sparkContext.defaultParallelism
    )
    sort_keys = ("doc_id", F.xxhash64("text"))
    (
        texts.repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_blocks, _BLOCK_SCHEMA)
        .withColumn("shard", F.spark_partition_id())
        .write.option("parquet.block.size", _ROW_GROUP_BYTES)
        .parquet(f"{path}/blocks")
    )
    shards = (
        _read_blocks(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("shard_tokens"))
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
        "shard_tokens"
    )
    shards.withColumn("shard_start", shard_start).write.parquet(f"{path}/shards")


def read_documents(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``.

    If an inclusive ``id_range`` is given, only the blocks containing those documents are unpacked.
    """
    blocks = _read_blocks_with_start(spark, path, _read_shards(spark, path))
    schema = "doc_id long, start long, n_tokens long, ids binary"
    if id_range is None:
        return blocks.mapInArrow(_decode_documents, schema)
    min_id, max_id = id_range
    return (
        blocks.filter(
            (F.col("last_doc_id") >= min_id) & (F.col("first_doc_id") <= max_id)
        )
        .mapInArrow(_decode_documents, schema)
        .filter(F.col("doc_id").between(min_id, max_id))
    )


def read_stream(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the tokens at positions ``[start, end)``, as one row of ``start`` and ``ids`` per block.

    Out-of-range positions are ignored.
    """

    def slice_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_rows(batches):
            block_start = block["start"].as_py()
            lower = max(start - block_start, 0)
            upper = min(end - block_start, block["n_tokens"].as_py())
            ids = _unpack_block(block, lower, upper - lower)
            yield pa.record_batch(
                {"start": [block_start + lower], "ids": [ids.tobytes()]}
            )

    def overlaps(start_col: str, count_col: str):
        return F.greatest(start_col, F.lit(start)) < F.least(
            F.col(start_col) + F.col(count_col), F.lit(end)
        )

    shards = _read_shards(spark, path).filter(overlaps("shard_start", "shard_tokens"))
    min_shard, max_shard = shards.select(F.min("shard"), F.max("shard")).first()
    return (
        _read_blocks_with_start(spark, path, shards)
        .filter(
            F.col("shard").between(min_shard, max_shard) & overlaps("start", "n_tokens")
        )
        .select("start", "n_tokens", "bits", "payload")
        .mapInArrow(slice_blocks, "start long, ids binary")
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_BLOCK_SCHEMA}, shard int").parquet(f"{path}/blocks")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/shards")


def _read_blocks_with_start(
    spark: SparkSession, path: str, shards: DataFrame
) -> DataFrame:
    """Read the blocks of the given shards and add each block's stream offset as ``start``."""
    blocks = _read_blocks(spark, path).join(broadcast_if_small(shards), "shard")
    return blocks.withColumn("start", F.col("shard_start") + F.col("offset"))


def _build_block(
    offset: int,
    doc_ids: pa.Array,
    ids: np.ndarray,
    doc_offsets: np.ndarray,
    bit_width: int,
) -> pa.RecordBatch:
    list_offsets = np.array([0, len(doc_ids)])
    return pa.record_batch(
        {
            "offset": [offset],
            "n_tokens": [len(ids)],
            "bits": [bit_width],
            "first_doc_id": pa.repeat(pc.min(doc_ids), 1),
            "last_doc_id": pa.repeat(pc.max(doc_ids), 1),
            "doc_ids": to_lists(doc_ids, list_offsets),
            "lengths": to_lists(np.diff(doc_offsets), list_offsets),
            "payload": [pack(ids, bit_width).tobytes()],
        }
    )


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _iter_rows(batches):
        offsets = lengths_to_offsets(block["lengths"].values.to_numpy())
        yield pa.record_batch(
            {
                "doc_id": block["doc_ids"].values,
                "start": block["start"].as_py() + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary(_unpack_block(block, 0, int(offsets[-1])), offsets),
            }
        )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _unpack_block(block: pa.StructScalar, start: int, count: int) -> np.ndarray:
    payload = np.frombuffer(block["payload"].as_buffer(), np.uint8)
    return unpack(payload, block["bits"].as_py(), start, count)
