"""Test prefix-table BPE encoding against the tiktoken library."""

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, strategies

from ebbtide.llm import byte_bpe, queries
from ebbtide.llm.corpus import vocabulary_path
from ebbtide.llm.fragments import FragmentEncoder
from ebbtide.llm.prefix_table import PrefixTable, parse_ranks
from tests.comparison import assert_same_rows
from tests.llm.brute_force import load_tiktoken_encoder, sha256
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXT_STRATEGY,
    make_documents_df,
    make_edge_case_documents_df,
    read_sample_rows,
    make_text_batch,
)
from tests.samples import make_df

RANK_FILE_NAME = "byte_bpe_50k.tiktoken"


def read_rank_file(name: str = RANK_FILE_NAME) -> bytes:
    return Path(vocabulary_path(name)).read_bytes()


@pytest.fixture(scope="module")
def codec():
    return byte_bpe.Codec(read_rank_file())


@pytest.fixture(scope="module")
def table():
    return PrefixTable(parse_ranks(read_rank_file()))


@given(EDGE_CASE_TEXT_STRATEGY, EDGE_CASE_TEXT_STRATEGY)
def test_append_preserves_prefix_encodings(table, prefix, suffix):
    encode_unsplit = load_tiktoken_encoder(RANK_FILE_NAME, r"[\s\S]+")
    table.assign(prefix.encode())
    table.append(suffix.encode())
    assert table.ids() == encode_unsplit(prefix + suffix)
    assert table.ids(len(prefix.encode())) == encode_unsplit(prefix)


@given(strategies.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=8))
def test_fragment_encoding_matches_full_text_encoding_with_low_memory_limit(
    codec, strings
):
    encoder = FragmentEncoder(codec.encode, may_cut=True, memory_bytes=200)
    for _ in range(2):
        ids, offsets = encoder.encode(make_text_batch(strings))
        assert list(map(list, np.split(ids, offsets[1:-1]))) == list(
            map(load_tiktoken_encoder(), strings)
        )


@pytest.mark.parametrize("name", [RANK_FILE_NAME, "byte_bpe_multi_50k.tiktoken"])
def test_long_character_runs_and_multilingual_text_match_tiktoken(name):
    strings = [
        "a" * 3001,
        "=" * 777,
        " " * 300 + "x",
        "Привет, мир! مرحبا नमस्ते こんにちは 𝔘",
    ]
    actual = byte_bpe.Codec(read_rank_file(name)).encode(strings).to_pylist()
    assert actual == list(map(load_tiktoken_encoder(name), strings))


def test_splitting_of_recent_unicode_characters_matches_tiktoken(codec):
    # Letters and digits from Unicode 16 and later, plus a permanently unassigned code point.
    recent_chars = "\u1c89\U00010d40\u088f\ua7ce\U00010940\U00011de0\U000323b0\uffff"
    strings = [
        f"a{character}'s 1{character}'t ({character})." for character in recent_chars
    ]
    assert codec.encode(strings).to_pylist() == list(
        map(load_tiktoken_encoder(), strings)
    )


@given(
    EDGE_CASE_TEXT_STRATEGY,
    strategies.integers(0, 45),
    strategies.integers(0, 6),
    EDGE_CASE_TEXT_STRATEGY,
)
def test_edit_matches_reencoding_edited_text(codec, text, start, length, replacement):
    encode = load_tiktoken_encoder()
    ids = codec.edit(np.array(encode(text), np.int32), start, length, replacement[:3])
    assert list(ids) == encode(text[:start] + replacement[:3] + text[start + length :])


def test_edge_case_rows_round_trip(spark):
    path = vocabulary_path(RANK_FILE_NAME)
    encoded_rows = byte_bpe.encode(make_edge_case_documents_df(spark), path).collect()
    assert_same_rows(
        encoded_rows,
        [(doc_id, load_tiktoken_encoder()(text)) for doc_id, text in EDGE_CASE_ROWS],
    )
    encoded_df = make_df(
        spark, "doc_id long, ids array<int>", [*encoded_rows, (99, None)]
    )
    expected = [
        (doc_id, (text or "").encode())
        for doc_id, text in [*EDGE_CASE_ROWS, (99, None)]
    ]
    assert_same_rows(byte_bpe.decode(encoded_df, path), expected)


def test_edits_with_nulls_append_insert_and_delete(spark):
    encode = load_tiktoken_encoder()
    ids = encode("one two three")
    edits = [
        (1, ids, None, None, "fold", "one two threefold"),
        (2, ids, 4, None, "ne", "one netwo three"),
        (3, ids, 3, 99, None, "one"),
        (None, None, -5, 1, "new", "new"),
    ]
    schema = "doc_id long, ids array<int>, start int, length int, replacement string, text string"
    edited_df = byte_bpe.apply_edits(
        make_df(spark, schema, edits).coalesce(1), vocabulary_path(RANK_FILE_NAME)
    )
    assert_same_rows(edited_df, [(edit[0], encode(edit[-1])) for edit in edits])


def test_empty_input_returns_no_rows(spark):
    assert (
        byte_bpe.encode_and_decode(
            make_documents_df(spark, []), vocabulary_path(RANK_FILE_NAME)
        ).collect()
        == []
    )


def test_unknown_ids_and_incomplete_vocabularies_raise_errors(codec):
    with pytest.raises(IndexError):
        codec.decode(pa.array([[50_256]]))
    with pytest.raises(ValueError, match="every single byte"):
        parse_ranks(base64.b64encode(b"a") + b" 0")


def test_round_trip_query_matches_tiktoken_on_sample_documents(spark, small_dir):
    def compute_expected_digests(row):
        ids = load_tiktoken_encoder()(row["text"])
        return (
            row["doc_id"],
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(row["text"]),
        )

    assert_same_rows(
        queries.bpe_round_trip(spark, small_dir),
        map(compute_expected_digests, read_sample_rows(small_dir)),
    )
