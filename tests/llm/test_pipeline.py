"""Tests that each pipeline stage takes effect and that clean documents pass every stage."""

import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    make_edge_case_documents_df,
    generate_text,
    with_conflicting_columns,
)

CLEAN_DOCUMENTS = [
    (100 + seed, generate_text(100 + seed, 120), "ka", "web") for seed in range(20)
]
CLEAN_DOCUMENTS += [
    (200 + seed, generate_text(seed, 120, "zy wx gh öb uf"), "zy", "web")
    for seed in range(20)
]
# One synthetic document for each filtering stage to drop.
REJECTED_DOCUMENT_BY_STAGE = {
    "quality_rules": (300, generate_text(300, 120).replace(" ", "### "), "ka", "web"),
    "language_id": (301, generate_text(301, 120, "→→ ★☆ ♠♣ ±§ ©®"), None, None),
    "exact_dedup": (50, *CLEAN_DOCUMENTS[0][1:]),
    "jaccard_join": (
        303,
        replace_random_words(CLEAN_DOCUMENTS[1][1], 0, 2),
        "ka",
        "web",
    ),
}


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    docs_df = make_edge_case_documents_df(
        spark, *CLEAN_DOCUMENTS, *REJECTED_DOCUMENT_BY_STAGE.values()
    )
    input_dtypes = docs_df.dtypes
    expected_ids = {
        row[0]
        for row in [
            *EDGE_CASE_ROWS,
            *CLEAN_DOCUMENTS,
            *REJECTED_DOCUMENT_BY_STAGE.values(),
        ]
    }
    dropped_edge_case_ids = {
        "quality_rules": {1, 2, 3, 4, 5, 7, -10},
        "exact_dedup": {8},
    }
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        if name in REJECTED_DOCUMENT_BY_STAGE:
            expected_ids -= {
                REJECTED_DOCUMENT_BY_STAGE[name][0]
            } | dropped_edge_case_ids.get(name, set())
            assert docs_df.dtypes == input_dtypes
        assert {
            doc_id for (doc_id,) in docs_df.select("doc_id").collect()
        } == expected_ids, name
    assert docs_df.filter("start = 0").count() == len(expected_ids)


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [6, 8, 8, 9, None]),
        ("language_id", [4, 5, 6, 7, 8, 8, 9, None]),
        ("exact_dedup", [2, 3, 4, 5, 6, 7, 9, -10, None]),
        ("jaccard_join", [1, 2, 3, 4, 6, 7, 8, 8, -10, None]),
        ("packing", [doc_id for doc_id, _ in EDGE_CASE_ROWS]),
    ],
)
def test_each_stage_handles_unfiltered_edge_case_rows(spark, name, ids):
    labelled_rows = [(*row, "ka") for row in EDGE_CASE_ROWS if row[0] != 9]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*labelled_rows, (9, dict(EDGE_CASE_ROWS)[9])])
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    per_doc_df = result_df.filter("start = 0") if name == "packing" else result_df
    assert_same_rows(per_doc_df.select("doc_id"), zip(ids))


def test_language_stage_keeps_all_documents_in_unlabelled_corpus(spark):
    docs_df = make_documents_df(spark, [row[:2] for row in CLEAN_DOCUMENTS])
    assert corpus_pipeline.language_id(spark, docs_df, "").count() == len(
        CLEAN_DOCUMENTS
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_fully_filtered_corpus_returns_no_sequences(spark, tmp_path, rows):
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
