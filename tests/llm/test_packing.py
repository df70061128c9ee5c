"""Tests that every document token is packed into exactly one sequence of power-of-two length."""

import zlib
from collections import Counter

import numpy as np
import pytest

from ebbtide.llm import queries
from ebbtide.llm.corpus import vocabulary_path
from ebbtide.llm.packing import split_power_of_two_chunks, pack_sequences
from tests.comparison import assert_same_rows
from tests.llm.brute_force import load_huggingface_encoder
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    read_sample_rows,
)

TOKENIZER_FILE_NAME = "byte_bpe_50k.json"


def split_into_greedy_chunks(doc_id, text, max_length):
    token_ids = np.array(
        [*load_huggingface_encoder(vocabulary_path(TOKENIZER_FILE_NAME))(text), 0],
        "<u4",
    )
    start = 0
    while start < len(token_ids):
        length = min(max_length, 1 << (len(token_ids) - start).bit_length() - 1)
        yield doc_id, start, length, len(token_ids), token_ids[
            start : start + length
        ].tobytes()
        start += length


def test_splits_document_by_binary_decomposition_of_length():
    doc_indices, lengths = split_power_of_two_chunks(np.array([2348, 1, 1024]), 1024)
    assert lengths.tolist() == [1024, 1024, 256, 32, 8, 4, 1, 1024]
    assert doc_indices.tolist() == [0] * 6 + [1, 2]


def test_packs_edge_case_rows_into_consecutive_sequences_and_full_batches(
    spark, tmp_path
):
    output_dir = tmp_path / "buckets"
    tokenizer_path = vocabulary_path(TOKENIZER_FILE_NAME)
    packed_df = pack_sequences(
        make_edge_case_documents_df(spark), tokenizer_path, 0, 64, 128, str(output_dir)
    )
    chunks = sorted(packed_df.collect(), key=lambda chunk: chunk.sequence_id)
    assert_same_rows(
        [(*chunk[:4], chunk.ids) for chunk in chunks],
        [
            chunk
            for row in EDGE_CASE_ROWS
            for chunk in split_into_greedy_chunks(*row, 64)
        ],
    )
    assert [(chunk.sequence_id, chunk.offset) for chunk in chunks] == [
        (sequence_id, 0) for sequence_id in range(len(chunks))
    ]
    assert chunks == sorted(chunks, key=lambda chunk: (-chunk.length, chunk.batch))
    batch_sizes = Counter((chunk.length, chunk.batch) for chunk in chunks)
    for (length, batch), count in batch_sizes.items():
        is_last = (length, batch + 1) not in batch_sizes
        assert count * length == 128 or (count * length < 128 and is_last)
    assert len(list(output_dir.glob("length=*"))) == len(
        {chunk.length for chunk in chunks}
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        queries.build_training_sequences(make_documents_df(spark, [])).collect() == []
    )


def test_rejects_non_power_of_two_max_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(
            make_documents_df(spark, []),
            vocabulary_path(TOKENIZER_FILE_NAME),
            0,
            max_length=1000,
        )


def test_query_matches_reference_on_sample_documents(spark, small_dir):
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for row in read_sample_rows(small_dir)
        for chunk in split_into_greedy_chunks(row["doc_id"], row["text"], 1024)
    ]
    columns = ("doc_id", "start", "length", "doc_tokens", "ids_crc32")
    assert_same_rows(queries.packed_chunks(spark, small_dir).select(*columns), expected)
