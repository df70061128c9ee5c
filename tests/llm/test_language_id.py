"""Tests for the language ID network's numerical correctness and held-out accuracy."""

import zlib

import numpy as np
import pytest

from ebbtide.llm import queries
from ebbtide.llm.byte_network import (
    Classifier,
    split_into_windows,
    compute_gradients,
    train_network,
)
from ebbtide.llm.language_id import (
    TrainingSettings,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
    read_sample_rows,
    make_text_batch,
)

# Two synthetic languages, the second far rarer than the first.
OTHER_LANGUAGE_SYLLABLES = "zhy брон wÿx ghö"
LABELLED_ROWS = [(seed, generate_text(seed, 60), "ka") for seed in range(300)]
LABELLED_ROWS += [
    (seed, generate_text(seed, 60, OTHER_LANGUAGE_SYLLABLES), "zh") for seed in range(5)
]
LABELLED_ROWS += [
    (0, "123", "digits"),
    (0, None, "none"),
    (0, generate_text(0, 60, OTHER_LANGUAGE_SYLLABLES), None),
]
FAST_TRAINING_SETTINGS = TrainingSettings(max_train_docs=30, steps=60)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_documents_df(spark, LABELLED_ROWS), FAST_TRAINING_SETTINGS
    )


def test_windows_cover_each_byte_exactly_once():
    windows, sizes, offsets = split_into_windows(
        make_text_batch(["A" * 64, "", "é" * 33])
    )
    assert sizes.tolist() == [64, 64, 2] and offsets.tolist() == [0, 1, 1, 3]
    assert windows.tobytes().rstrip(b"\0").decode() == "a" * 64 + "é" * 33


def test_gradients_match_finite_differences_of_prediction_loss():
    windows, _, offsets = split_into_windows(
        make_text_batch(
            [generate_text(1, 30), generate_text(2, 30, OTHER_LANGUAGE_SYLLABLES)]
        )
    )
    labels = np.repeat([0, 1], np.diff(offsets))
    network = train_network(windows, labels, 2, n_filters=2, steps=1, seed=0)
    assert not network.kernels[2:, :, :2].any() and network.kernels[3, :, 4:].any()

    def compute_loss():
        probabilities = Classifier(network).probabilities(windows)
        return -np.log(probabilities[np.arange(len(labels)), labels]).mean()

    for params, gradients in zip(network, compute_gradients(network, windows, labels)):
        max_grad_index = np.abs(gradients).argmax()
        base_loss = compute_loss()
        params.flat[max_grad_index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradients.flat[max_grad_index], rel=0.05
        )
        params.flat[max_grad_index] -= 1e-3


def test_training_sample_includes_rare_language_and_ignores_ids_and_order(spark, model):
    reordered_rows = [(None, text, lang) for _, text, lang in reversed(LABELLED_ROWS)]
    retrained_model = train_language_model(
        make_documents_df(spark, reordered_rows), FAST_TRAINING_SETTINGS
    )
    assert model.languages == retrained_model.languages == ("ka", "zh")
    assert all(map(np.array_equal, model.network, retrained_model.network))


def test_handles_edge_cases_and_text_starting_in_another_language(spark, model):
    mixed_text = (
        f"{generate_text(1, 200)} {generate_text(2, 300, OTHER_LANGUAGE_SYLLABLES)}"
    )
    docs_df = make_edge_case_documents_df(spark, (20, mixed_text, "ka"))
    predictions_df = identify_languages(docs_df, model)
    rows = predictions_df.collect()
    assert (
        predictions_df.columns == docs_df.columns
        and len(rows) == len(EDGE_CASE_ROWS) + 1
    )
    predictions_by_id = {row.doc_id: (row.lang_pred, row.score) for row in rows}
    assert {predictions_by_id[doc_id] for doc_id in (1, 2, 3, -10)} == {("und", 0)}
    assert all(
        predictions_by_id[doc_id] == ("ka", pytest.approx(1, abs=0.05))
        for doc_id in (6, 8, 9, None)
    )
    assert predictions_by_id[20] == ("zh", pytest.approx(0.77, abs=0.05))


def test_filter_returns_high_confidence_target_language_rows_unchanged(spark, model):
    extra_rows = (
        20,
        f"{generate_text(1, 200)} {generate_text(2, 300, OTHER_LANGUAGE_SYLLABLES)}",
    ), (21, generate_text(3, 50, OTHER_LANGUAGE_SYLLABLES))
    docs_df = make_edge_case_documents_df(spark, *extra_rows).filter(
        "NOT doc_id IN (4, 5, 7)"
    )
    assert_same_rows(
        filter_by_language(docs_df, model, 0.9, ["zh"]), docs_df.filter("doc_id = 21")
    )


def test_untrained_model_predicts_undetermined_language(spark, model):
    untrained_model = train_language_model(make_documents_df(spark, []))
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, "some words")]), untrained_model
    )
    assert_same_rows(predictions_df.select("lang_pred", "score"), [("und", 0.0)])
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(medium_dir)}
    rows = queries.document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
