"""Test that the fingerprint exchange finds the same duplicates as grouping by text."""

import duckdb
import numpy as np
import pytest
from hypothesis import given, strategies

from ebbtide.llm import queries
from ebbtide.llm.exact_dedup import (
    ExchangeSettings,
    drop_exact_duplicates,
    find_exact_duplicates,
    find_duplicate_fingerprints,
)
from ebbtide.llm.golomb import optimal_bit_width, decode_lists, encode_lists
from ebbtide.llm.ragged import lengths_to_offsets
from ebbtide.llm.sql import EXACT_DUPLICATES_SQL
from tests.comparison import assert_same_rows
from tests.llm.brute_force import sha256
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
)

# Use a tiny fingerprint space to force frequent collisions between distinct texts.
HIGH_COLLISION_SETTINGS = ExchangeSettings(
    sparsity=1, task_fingerprints=4, filter_words=1
)
DUPLICATE_ROWS = [(100 + index, "the same again") for index in range(300)]


@given(
    strategies.lists(
        strategies.sets(strategies.integers(0, 5000)).map(sorted), min_size=1
    ),
    strategies.integers(0, 14),
)
def test_golomb_encoding_round_trips(sorted_lists, bit_width):
    counts = np.array([len(sorted_list) for sorted_list in sorted_lists])
    values = np.array(
        [value for sorted_list in sorted_lists for value in sorted_list], np.int64
    )
    encoded = encode_lists(values, lengths_to_offsets(counts), bit_width)
    assert np.array_equal(
        decode_lists(*encoded, counts, np.full(len(sorted_lists), bit_width)), values
    )


def test_bits_per_fingerprint_are_close_to_entropy_bound():
    values = np.unique(np.random.default_rng(0).integers(0, 10_000 << 10, 10_000))
    encoded, _ = encode_lists(
        values, np.array([0, len(values)]), optimal_bit_width(10_000 << 10, 10_000)
    )
    assert 8 * len(encoded) / len(values) < 11.7


def test_finds_duplicate_fingerprints_within_and_across_partitions(spark):
    # 1007 appears twice in one partition; 900 to 909 each appear in two partitions.
    range_dfs = spark.range(1000, numPartitions=3), spark.range(
        900, 910, numPartitions=1
    )
    same_partition_df = spark.range(2, numPartitions=1).selectExpr("1007L")
    duplicates_df = find_duplicate_fingerprints(
        range_dfs[0].union(range_dfs[1]).union(same_partition_df), 4, 256, 1000
    )
    assert {value for (value,) in duplicates_df.collect()} == {1007, *range(900, 910)}


@pytest.mark.parametrize("settings", [ExchangeSettings(), HIGH_COLLISION_SETTINGS])
def test_marks_one_row_to_keep_per_text_in_edge_case_rows(spark, settings):
    ids_by_text = {}
    for doc_id, text in EDGE_CASE_ROWS + DUPLICATE_ROWS + DUPLICATE_ROWS[-1:]:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    expected = [
        (doc_id, ids[-1], len(ids), row_number == len(ids), sha256(text))
        for text, ids in ids_by_text.items()
        for row_number, doc_id in enumerate(ids, 1)
    ]
    docs_df = make_edge_case_documents_df(spark, *DUPLICATE_ROWS, DUPLICATE_ROWS[-1])
    assert_same_rows(find_exact_duplicates(docs_df, settings), expected)


def test_drop_exact_duplicates_returns_retained_rows_unchanged(spark):
    docs_df = make_edge_case_documents_df(
        spark,
        (50, None, "xx", None),
        (None, "two   words"),
        *DUPLICATE_ROWS,
        DUPLICATE_ROWS[-1],
    )
    deduplicated_df = drop_exact_duplicates(docs_df, HIGH_COLLISION_SETTINGS)
    expected_filter = "doc_id IN (3, 4, 5, 6, 7, 9, -10, 50, 399) OR (doc_id IS NULL AND length(text) > 20)"
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(deduplicated_df, docs_df.filter(expected_filter).distinct())


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
        )
        expected = connection.execute(EXACT_DUPLICATES_SQL).fetchall()
    assert_same_rows(queries.exact_duplicates(spark, medium_dir), expected)
