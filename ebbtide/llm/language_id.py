"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. At inference time, each full text
is split into fixed-length windows whose probabilities are averaged, weighted by window size. The
score therefore approximates the fraction of the text written in the predicted language.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.byte_network import (
    WINDOW_BYTES,
    Classifier,
    Network,
    split_into_windows,
    train_network,
)
from ebbtide.llm.corpus import text_bytes, wrap_in_struct
from ebbtide.llm.ragged import row_sums
from ebbtide.llm.texts import Texts
from ebbtide.operators.frames import broadcast_if_small
from ebbtide.session import checkpoint

UNDETERMINED = "und"

_EXCERPT_BYTES = 8 * WINDOW_BYTES


@dataclass(frozen=True)
class TrainingSettings:
    """Training settings for the language classifier.

    ``max_train_docs`` caps the sample size; up to 512 bytes per document are collected to the
    driver. ``n_filters`` is the number of convolution filters per kernel width. Increase it and
    ``steps`` when training on dozens of languages.
    """

    max_train_docs: int = 10_000
    n_filters: int = 16
    steps: int = 500
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and the trained network, which is None without training data."""

    languages: tuple[str, ...]
    network: Network | None


def train_language_model(
    labelled_docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` columns.

    Rows with no language or no letters are skipped. The sample is roughly balanced across
    languages and selected by text hash, so it is independent of row order and deduplicated.
    """
    sort_keys = [("lang", "ascending"), ("text", "ascending")]
    sample = _sample_training_docs(labelled_docs, settings).toArrow().sort_by(sort_keys)
    if not len(sample):
        return LanguageModel((), None)
    labels = sample["lang"].combine_chunks().dictionary_encode()
    windows, _, offsets = split_into_windows(Texts.of(sample["text"]))
    network = train_network(
        windows,
        np.repeat(labels.indices.to_numpy(), np.diff(offsets)),
        len(labels.dictionary),
        settings.n_filters,
        settings.steps,
        settings.seed,
    )
    return LanguageModel(tuple(labels.dictionary.to_pylist()), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, predicted from the full ``text`` only.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties go to the language that sorts first. All rows are returned, and existing
    columns with either name are overwritten. Empty input produces an empty result.
    """
    predictions = _with_prediction(docs, model)
    doc = F.col("doc")
    for name in ("lang_pred", "score"):
        doc = doc.withField(name, F.col(name))
    return predictions.select(doc.alias("doc")).select("doc.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``."""
    is_allowed = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    is_confident = (F.col("score") > 0) & (F.col("score") >= min_score)
    return (
        _with_prediction(docs, model).filter(is_allowed & is_confident).select("doc.*")
    )


def _has_letter(text_col: str) -> Column:
    return F.col(text_col).rlike(r"\p{L}")


def _sample_training_docs(
    labelled_docs: DataFrame, settings: TrainingSettings
) -> DataFrame:
    candidates = labelled_docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), "text"
    )
    lang_counts = checkpoint(candidates.groupBy("lang").count())
    text_hash = F.pmod(F.xxhash64(F.lit(settings.seed), "text"), F.lit(1 << 52))
    # Sorting by each document's expected rank within its language samples languages round-robin.
    expected_rank = text_hash / (1 << 52) * F.col("count")
    start = (
        text_hash % F.greatest(F.octet_length("text") - _EXCERPT_BYTES + 1, F.lit(1))
        + 1
    )
    excerpt = F.substring(text_bytes(), start.cast("int"), _EXCERPT_BYTES)
    return (
        candidates.join(broadcast_if_small(lang_counts), "lang")
        .filter((expected_rank <= settings.max_train_docs) & _has_letter("text"))
        .select(expected_rank.alias("place"), "lang", excerpt.alias("text"))
        .distinct()
        .orderBy("place", "lang", "text")
        .limit(settings.max_train_docs)
    )


def _with_prediction(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each input row as a ``doc`` struct alongside ``lang_pred`` and ``score``."""
    if model.network is None:
        return wrap_in_struct(docs).withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        )

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = Classifier(model.network)
        labels = pa.array([*model.languages, UNDETERMINED])
        for batch in batches:
            proportions = _compute_language_proportions(
                Texts.of(batch), classifier, len(model.languages)
            )
            scores = np.minimum(proportions.max(axis=1), 1)
            label_indices = np.where(
                scores > 0, proportions.argmax(axis=1), len(model.languages)
            )
            yield pa.StructArray.from_arrays(
                [labels.take(label_indices), scores], ["lang_pred", "score"]
            )

    # Mark the UDF nondeterministic so Spark does not duplicate it in downstream filters.
    predict_udf = F.arrow_udf(
        predict, "lang_pred string, score double"
    ).asNondeterministic()
    input_bytes = text_bytes(F.when(_has_letter("doc.text"), F.col("doc.text")))
    return (
        wrap_in_struct(docs)
        .withColumn("found", predict_udf(input_bytes))
        .select("doc", "found.*")
    )


def _compute_language_proportions(
    texts: Texts, classifier: Classifier, n_languages: int
) -> np.ndarray:
    weighted_sums = np.zeros((len(texts.lengths), n_languages))
    for rows, chunk in texts.chunks():
        windows, sizes, offsets = split_into_windows(chunk)
        weighted_sums[rows] = row_sums(
            classifier.probabilities(windows) * sizes[:, None], offsets, float
        )
    return weighted_sums / np.maximum(texts.lengths, 1)[:, None]
