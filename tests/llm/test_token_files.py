"""Tests that token files round-trip the exact output of the Hugging Face tokenizers library."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models, pre_tokenizers

from ebbtide.llm import queries
from ebbtide.llm.bit_packing import min_bit_width, pack, unpack
from ebbtide.llm.corpus import vocabulary_path
from ebbtide.llm.token_files import read_documents, read_stream, write_token_files
from ebbtide.llm.tokenizing import load_tokenizer
from tests.comparison import assert_same_rows
from tests.llm.brute_force import load_huggingface_encoder
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXT_STRATEGY,
    make_documents_df,
    make_edge_case_documents_df,
    read_sample_rows,
)

WORD_TOKENIZER_FILE_NAME = "word_bpe_49k.json"


def unpack_token_ids(buffer: bytes) -> list[int]:
    return np.frombuffer(buffer, "<u4").tolist()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('tokens')}/odd"
    write_token_files(
        make_edge_case_documents_df(spark),
        path,
        vocabulary_path(WORD_TOKENIZER_FILE_NAME),
        2,
        block_tokens=50,
    )
    return path


@pytest.fixture(scope="module")
def stored(spark, folder):
    return sorted(read_documents(spark, folder).collect(), key=lambda row: row.start)


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_dense_and_supports_random_access(bits):
    token_ids = np.random.default_rng(bits).integers(0, 1 << bits, 131, dtype=np.uint32)
    payload = pack(token_ids, bits)
    packed_int = sum(int(value) << bits * i for i, value in enumerate(token_ids))
    assert payload.tobytes() == packed_int.to_bytes(-(-131 * bits // 8), "little")
    for start, count in ((0, 131), (67, 5), (130, 1), (9, 0)):
        assert np.array_equal(
            unpack(payload, bits, start, count), token_ids[start : start + count]
        )


def test_bit_width_is_smallest_that_fits_vocabulary():
    assert [min_bit_width(vocab_size) for vocab_size in (1, 2, 256, 257, 49_408)] == [
        1,
        1,
        8,
        9,
        16,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE_NAME, "byte_bpe_50k.json"])
@settings(max_examples=4)
@given(strategies.lists(EDGE_CASE_TEXT_STRATEGY, min_size=100, max_size=100))
def test_splitting_into_fragments_preserves_token_ids(spark, name, texts):
    texts = texts + [
        f"{char} {char}x A{char}{char}." for char in map(chr, range(0x300))
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    ((_, token_ids, offsets),) = load_tokenizer(
        spark, vocabulary_path(name), 7
    ).encode_batches([batch])
    expected = [
        [*load_huggingface_encoder(vocabulary_path(name))(text), 7] for text in texts
    ]
    assert list(map(list, np.split(token_ids, offsets[1:-1]))) == expected


def test_edge_case_rows_round_trip_in_id_order_without_gaps(stored):
    encode = load_huggingface_encoder(vocabulary_path(WORD_TOKENIZER_FILE_NAME))
    assert [row.doc_id for row in stored] == [None, -10, 1, 2, 3, 4, 5, 6, 7, 8, 8, 9]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]
    assert_same_rows(
        [(row.doc_id, unpack_token_ids(row.ids)) for row in stored],
        [(doc_id, [*encode(text), 2]) for doc_id, text in EDGE_CASE_ROWS],
    )


def test_reads_document_ranges_and_token_ranges(spark, folder, stored):
    assert_same_rows(read_documents(spark, folder, (3, 5)), stored[4:7])
    stream = b"".join(row.ids for row in stored)
    n_tokens = len(stream) // 4
    for start, end in (
        (3, 400),
        (n_tokens - 1, n_tokens + 9),
        (n_tokens, n_tokens + 9),
        (5, 5),
    ):
        slices = sorted(read_stream(spark, folder, start, end).collect())
        assert (
            b"".join(token_slice.ids for token_slice in slices)
            == stream[4 * start : 4 * end]
        )


def test_does_not_overwrite_existing_files(spark, folder):
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            make_documents_df(spark, []),
            folder,
            vocabulary_path(WORD_TOKENIZER_FILE_NAME),
            2,
        )


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []),
        str(tmp_path),
        vocabulary_path(WORD_TOKENIZER_FILE_NAME),
        2,
    )
    assert read_documents(spark, str(tmp_path)).collect() == []


def test_small_word_level_tokenizer_uses_minimal_bit_width_and_unsplit_text(
    spark, tmp_path
):
    tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "a b": 1, "c": 2, "d": 3}, unk_token="?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Split(",", "removed")
    tokenizer.save(tokenizer_path := f"{tmp_path}/tiny.json")
    write_token_files(
        make_documents_df(spark, [(1, "a b,d,x,c,c,d,d")]),
        f"{tmp_path}/out",
        tokenizer_path,
        4,
    )
    (block,) = spark.read.parquet(f"{tmp_path}/out/blocks").collect()
    assert (block.bits, len(block.payload)) == (3, 3)
    assert unpack_token_ids(read_documents(spark, f"{tmp_path}/out").first().ids) == [
        1,
        3,
        0,
        2,
        2,
        3,
        3,
        4,
    ]


def test_query_matches_reference_on_sample_documents(spark, small_dir):
    expected, start = [], 0
    for row in sorted(read_sample_rows(small_dir), key=lambda row: row["doc_id"]):
        token_ids = np.array(
            [
                *load_huggingface_encoder(vocabulary_path(WORD_TOKENIZER_FILE_NAME))(
                    row["text"]
                ),
                2,
            ],
            "<u4",
        )
        expected.append((row["doc_id"], start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert_same_rows(queries.token_file_round_trip(spark, small_dir), expected)
