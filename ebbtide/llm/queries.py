"""Queries that run each corpus operator on a full table with its standard settings.

The data directory contains ``documents.parquet``, ``pages.parquet`` and ``conversations.parquet``.
Large token id or text outputs are replaced with digests that can be compared across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.byte_bpe import encode_and_decode
from ebbtide.llm.chat_format import format_conversations, parse_conversations
from ebbtide.llm.corpus import vocabulary_path
from ebbtide.llm.exact_dedup import find_exact_duplicates
from ebbtide.llm.html_extraction import extract_main_text
from ebbtide.llm.jaccard_join import find_similarity_components
from ebbtide.llm.language_id import identify_languages, train_language_model
from ebbtide.llm.lm_scoring import score_documents
from ebbtide.llm.packing import pack_sequences
from ebbtide.llm.quality import evaluate_quality
from ebbtide.llm.token_files import read_documents, write_token_files
from ebbtide.session import new_scratch_path


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership using the CRC-32 of ``doc_id`` as a string; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents using five-word shingles and a Jaccard similarity threshold of 0.75."""
    return find_similarity_components(read_table(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and decoded bytes."""
    ranks_path = vocabulary_path("byte_bpe_50k.tiktoken")
    return encode_and_decode(read_table(spark, data_dir), ranks_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with language models trained on six of seven folds."""
    return score_documents(read_table(spark, data_dir), held_out=in_fold(2, 7))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read them back, returning each document's location and checksum."""
    output_dir = new_scratch_path(spark)
    tokenizer_path = vocabulary_path("word_bpe_49k.json")
    write_token_files(read_table(spark, data_dir), output_dir, tokenizer_path, end_id=2)
    return (
        read_documents(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact text deduplication."""
    return find_exact_duplicates(read_table(spark, data_dir))


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules for its language and source."""
    return evaluate_quality(read_table(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on three of four folds."""
    docs = read_table(spark, data_dir).withColumn("held_out", in_fold(2, 4))
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of up to 1,024 byte-level BPE tokens, with end-of-text id 0."""
    return pack_sequences(docs, vocabulary_path("byte_bpe_50k.json"), end_id=0)


def compute_chunk_digests(sequences: DataFrame) -> DataFrame:
    """Return each chunk's position in its document and sequence, and a checksum of its ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return sequences.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "batch",
    )


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents and return the position and checksum of each chunk."""
    return compute_chunk_digests(build_training_sequences(read_table(spark, data_dir)))


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format and reparse each conversation, returning digests of its turns and loss target text."""
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    loss_text = F.array_join("learned", "")
    return parse_conversations(format_conversations(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.col("n_chars").alias("formatted_chars"),
    )
