"""Tests for the word model against reference counts and the context-mixing model on held-out text."""

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbtide.llm import queries
from ebbtide.llm.context_mixing import (
    Mixer,
    MixingSettings,
    compute_bit_contexts,
    build_context_windows,
)
from ebbtide.llm.lm_scoring import score_documents
from ebbtide.llm.window_costs import compute_window_costs
from tests.comparison import assert_same_rows, collect_as_dict
from tests.llm.brute_force import train_word_model
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
    read_sample_rows,
    make_text_batch,
)
from tests.samples import make_df

SMALL_MIXING_SETTINGS = MixingSettings(table_bits=16)
WORD_MODEL_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


def make_context_windows(*texts: str) -> np.ndarray:
    return build_context_windows(make_text_batch(texts), SMALL_MIXING_SETTINGS.history)[
        0
    ]


@pytest.fixture(scope="module")
def mixers():
    """Return an untrained and a trained mixer built from the same count table."""
    train_windows = make_context_windows(generate_text(1, 20_000))
    bits, _, slots = compute_bit_contexts(train_windows, SMALL_MIXING_SETTINGS)
    count_table = np.zeros((2, 1 << SMALL_MIXING_SETTINGS.table_bits), np.float32)
    np.add.at(count_table, (bits, slots), 1)
    trained_mixer = Mixer(count_table, SMALL_MIXING_SETTINGS)
    trained_mixer.learn(*np.unique(train_windows, return_counts=True))
    return Mixer(count_table, SMALL_MIXING_SETTINGS), trained_mixer


def test_window_contains_byte_and_history_from_same_text():
    window_bytes = [
        int(window).to_bytes(5, "little") for window in make_context_windows("ab", "")
    ]
    assert [
        raw.replace(b"\xff", b"_") for raw in window_bytes
    ] == b"____a ___ab __ab_ _____".split()


@pytest.mark.parametrize("history", [b"a ka", b"\xff" * 4, b"?!?!"])
def test_next_byte_probabilities_sum_to_one(mixers, history):
    windows = [int.from_bytes(history + bytes([byte]), "little") for byte in range(256)]
    assert (2 ** -mixers[1].costs(np.array(windows, np.uint64))).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_training_moves_held_out_cost_toward_entropy(mixers):
    # Words have four possible lengths and average 2.5 syllables (drawn from ten) and six bytes.
    entropy = (2 + 2.5 * math.log2(10)) / 6
    untrained_cost, trained_cost = (
        mixer.costs(make_context_windows(generate_text(2, 2000))).mean()
        for mixer in mixers
    )
    assert 0 < trained_cost - entropy < min(0.75 * (untrained_cost - entropy), 0.1)


def test_edge_case_rows_match_word_model_and_have_finite_scores(spark):
    scored_rows = score_documents(
        make_edge_case_documents_df(spark),
        F.col("doc_id").isin(2, 7, 9),
        SMALL_MIXING_SETTINGS,
    ).collect()
    model = train_word_model(
        text for doc_id, text in EDGE_CASE_ROWS if doc_id not in (2, 7, 9)
    )
    expected = [
        (doc_id, doc_id in (2, 7, 9), *model(text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows([row[:6] for row in scored_rows], expected)
    assert all(-math.inf < row.score < 0 < row.bits_per_byte for row in scored_rows)


def test_scores_rank_by_fluency_and_are_independent_of_held_out_rows_and_order(spark):
    train_rows = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(30)]
    fluent = generate_text(100, 100)
    scrambled = "".join(random.Random(0).sample(fluent, len(fluent)))

    def compute_bits_per_byte(rows):
        scored_df = score_documents(
            make_documents_df(spark, rows),
            F.col("doc_id") >= 100,
            SMALL_MIXING_SETTINGS,
        )
        return collect_as_dict(scored_df, "doc_id", "bits_per_byte")

    scores = compute_bits_per_byte(
        [*train_rows, (100, fluent), (101, scrambled), (102, fluent.upper())]
    )
    reordered_scores = compute_bits_per_byte([(100, fluent), *reversed(train_rows)])
    assert scores[100] == scores[102] < 2 and scores[101] > 5
    assert reordered_scores == {doc_id: scores[doc_id] for doc_id in reordered_scores}


def test_replicated_shards_score_each_window_once_and_form_one_distribution(spark):
    # Extend a few known contexts with every possible next byte.
    histories = [b"a ka", b"lomi", b" suk"]
    probes = [history + bytes([byte]) for history in histories for byte in range(256)]
    rows = [
        (False, generate_text(1, 40).encode()),
        *[(True, probe) for probe in probes],
    ]
    texts_df = make_df(spark, "held_out boolean, text binary", rows)
    cost_rows = compute_window_costs(
        texts_df, MixingSettings(table_bits=14, shard_windows=100)
    ).collect()
    bits_by_window = dict(cost_rows)
    assert len(bits_by_window) == len(cost_rows) > 1200
    for history in histories:
        continuations = {probe.lower() for probe in probes if probe.startswith(history)}
        # Uppercase bytes never occur, so their small probability mass is missing from the sum.
        assert (
            0.9
            < sum(
                2 ** -bits_by_window[int.from_bytes(window, "little")]
                for window in continuations
            )
            < 1
        )


def test_sharding_scales_model_capacity_beyond_one_table(spark):
    syllables = " ".join(
        consonant + vowel for consonant in "bdgklmnprstv" for vowel in "aeiou"
    )
    vocabulary = generate_text(0, 400, syllables).split()
    rng = random.Random(0)
    docs_df = make_documents_df(
        spark,
        [(doc_id, " ".join(rng.choices(vocabulary, k=900))) for doc_id in range(9)],
    )

    def compute_held_out_bits(shard_windows):
        settings = MixingSettings(
            orders=(0, 3, 4), table_bits=12, shard_windows=shard_windows
        )
        scored_df = score_documents(docs_df, F.col("doc_id") == 0, settings)
        return collect_as_dict(scored_df, "doc_id", "bits_per_byte")[0]

    assert compute_held_out_bits(shard_windows=400) < 0.8 * compute_held_out_bits(
        shard_windows=10**9
    )


def test_each_byte_costs_eight_bits_without_training_rows(spark):
    (row,) = score_documents(
        make_documents_df(spark, [(1, "a b")]), F.lit(True), SMALL_MIXING_SETTINGS
    ).collect()
    assert row[2:6] == (3, 0, 0, 0) and row.bits_per_byte == pytest.approx(8)
    assert row.score == pytest.approx(-32 * math.log10(2))


def test_empty_input_returns_no_rows(spark):
    assert (
        score_documents(
            make_documents_df(spark, []), F.lit(False), SMALL_MIXING_SETTINGS
        ).collect()
        == []
    )


def test_query_matches_reference_on_sample_documents(spark, small_dir):
    rows = [
        (row["doc_id"], zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2, row["text"])
        for row in read_sample_rows(small_dir)
    ]
    model = train_word_model(text for _, held_out, text in rows if not held_out)
    scored_df = queries.language_model_scores(spark, small_dir)
    assert_same_rows(
        scored_df.select(*WORD_MODEL_COLUMNS),
        [(*row[:2], *model(row[2])) for row in rows],
    )
    assert (
        scored_df.filter("held_out").select(F.median("bits_per_byte")).first()[0] < 2.7
    )
