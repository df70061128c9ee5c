"""Tests for quality counts against plain Python, sketches against exact quantiles, and filter rules."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbtide.llm import queries
from ebbtide.llm.quality import QualitySettings, evaluate_quality, filter_by_quality
from ebbtide.llm.quantile_sketch import (
    RELATIVE_ACCURACY,
    merge_sketches,
    estimate_quantiles,
    build_sketches,
)
from tests.comparison import assert_same_rows, collect_as_dict
from tests.llm.brute_force import quality_counts
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.samples import make_df

COUNT_COLUMNS = ("doc_id", *quality_counts(""))


def make_numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + count))


def test_handles_edge_cases_and_base_check_boundaries(spark):
    repeated_span = make_numbered_words(0, 9)
    extra_rows = [
        (20, make_numbered_words(0, 19)),
        (21, make_numbered_words(0, 20)),
        (22, f"{repeated_span} {make_numbered_words(100, 42)} {repeated_span}"),
        (23, f"{repeated_span} {make_numbered_words(100, 41)} {repeated_span}"),
        (24, "a\na\n \n \n\na \nA\na\r\n#*$%&|<>!\na"),
        (25, "go " * 8),
        (26, "go " * 9),
    ]
    results = evaluate_quality(
        make_edge_case_documents_df(spark, *extra_rows)
    ).collect()
    expected = [
        (doc_id, *quality_counts(text).values())
        for doc_id, text in EDGE_CASE_ROWS + extra_rows
    ]
    assert_same_rows(
        [[row[name] for name in COUNT_COLUMNS] for row in results], expected
    )
    failed_ids = {row.doc_id for row in results if row.base_failed}
    assert failed_ids & {20, 21, 22, 23} == {20, 23}
    assert not any(row.kept for row in results if row.base_failed)


def test_thresholds_are_per_group_with_language_fallback_for_small_groups(spark):
    def make_symbol_heavy_text(seed):
        return generate_text(seed, 80).replace("a ", "a# ").replace("o ", "o# ")

    def make_long_word_text(seed):
        return generate_text(seed, 80, "schafts ungens keiten lichen")

    rows = [(seed, generate_text(seed, 80), "aa", "news") for seed in range(100)]
    rows += [
        (seed, make_symbol_heavy_text(seed), "aa", "code") for seed in range(100, 112)
    ]
    rows += [(seed, make_long_word_text(seed), None, None) for seed in range(200, 212)]
    rows += [
        (300, make_symbol_heavy_text(300), "aa", "news"),
        (301, make_long_word_text(301), "aa", "news"),
        (302, make_long_word_text(302), None, "tiny"),
        (303, generate_text(303, 80), None, "tiny"),
        (304, generate_text(304, 80).upper(), "rare", "tiny"),
        (305, generate_text(305, 80), "rare", "tiny"),
    ]
    result_df = evaluate_quality(
        make_documents_df(spark, rows), QualitySettings(min_group_docs=10)
    )
    assert collect_as_dict(result_df.filter("NOT kept"), "doc_id", "failed_rules") == {
        300: ["symbols"],
        301: ["word_length"],
        303: ["word_length"],
        304: ["capitals"],
    }


def test_filter_returns_passing_rows_unchanged(spark):
    docs_df = make_edge_case_documents_df(
        spark, (8, "too short"), (30, generate_text(30, 60).replace(" ", "### "))
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(
        filtered_df,
        docs_df.filter("nvl(doc_id, 6) IN (6, 8, 9) AND text != 'too short'"),
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []


def test_merged_sketches_approximate_global_quantiles(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 900), np.zeros(100))
    values_df = make_df(
        spark, "part int, value double", [*enumerate(values), (0, None)]
    )
    merged_df = merge_sketches(
        build_sketches(
            values_df.withColumn("part", F.col("part") % 7), ["part"], "value"
        ),
        [],
    )
    quantiles = {"low": 0.05, "middle": 0.5, "high": 0.99}
    count, *estimates = estimate_quantiles(merged_df, [], quantiles).first()
    exact = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    assert count == 1000 and estimates == pytest.approx(exact, rel=RELATIVE_ACCURACY)


def test_query_matches_reference_counts_and_labels(spark, medium_dir):
    results_by_id = {
        row.doc_id: row for row in queries.quality_results(spark, medium_dir).collect()
    }
    for row in read_sample_rows(medium_dir):
        assert (
            results_by_id[row["doc_id"]].asDict().items()
            >= quality_counts(row["text"]).items()
        )
    labelled_results = [
        (row["quality"], results_by_id[row["doc_id"]])
        for row in read_sample_rows(medium_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept
                for is_high_quality, row in labelled_results
                if is_high_quality and not row.base_failed
            ]
        )
        > 0.99
    )
    assert (
        np.mean(
            [
                row.kept
                for is_high_quality, row in labelled_results
                if not is_high_quality
            ]
        )
        < 0.05
    )
