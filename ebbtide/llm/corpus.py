"""Shared Spark helpers for operator input columns, partition sizing and vocabulary files."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.operators.frames import MAX_BROADCAST_BYTES, sum_or_zero


def text_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and binary ``text`` to avoid name collisions with output columns."""
    return docs_df.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))


def wrap_in_struct(docs_df: DataFrame) -> DataFrame:
    """Nest all columns in a ``doc`` struct so that temporary columns cannot collide with them."""
    return docs_df.select(F.struct("*").alias("doc"))


def estimate_num_partitions(
    texts_df: DataFrame, partition_bytes: int, min_partitions: int
) -> int:
    """Return the number of partitions needed for about ``partition_bytes`` of ``text`` in each."""
    total_bytes = texts_df.select(sum_or_zero(F.octet_length("text"))).first()[0]
    return max(min_partitions, -(-total_bytes // partition_bytes))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file; ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the bytes of a small local file so that executors need no access to its path."""
    if (size := os.path.getsize(path)) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"{path} has {size} bytes; at most {MAX_BROADCAST_BYTES} are broadcast"
        )
    return spark.sparkContext.broadcast(Path(path).read_bytes())
