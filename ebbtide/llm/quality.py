"""Document quality filtering with adaptive thresholds per language and source.

Fixed thresholds tuned for English news would reject German text for its long words and programming
forums for their symbols. Instead, each rule's metric is summarized in a quantile sketch per
language and source, and a document fails if it falls far outside its group's interquartile range.
There is no fixed rejection rate: these rules drop nothing from a group without outliers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.corpus import wrap_in_struct
from ebbtide.llm.quantile_sketch import (
    merge_sketches,
    estimate_quantiles,
    build_sketches,
)
from ebbtide.llm.text_statistics import text_statistics
from ebbtide.operators.frames import broadcast_if_small, explode_named_values
from ebbtide.session import checkpoint

GROUP_KEYS = ("lang", "source")
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


@dataclass(frozen=True)
class Rule:
    """A quality metric, as SQL over ``text_statistics``, and whether low or high outliers fail.

    ``least_spread`` is a lower bound on the interquartile range. It applies to groups with little
    variation, such as one where most documents contain no symbols.
    """

    name: str
    measure: str
    least_spread: float
    rejects_low: bool = False
    rejects_high: bool = True


RULES = (
    Rule("word_length", "try_divide(word_chars, n_words)", 0.4, rejects_low=True),
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.03),
    Rule(
        "punctuation", "try_divide(word_chars - n_letters - n_digits, word_chars)", 0.05
    ),
    Rule("digits", "try_divide(n_digits, word_chars)", 0.1),
    Rule("capitals", "try_divide(n_capitals, n_letters)", 0.06),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.15),
    Rule("echoes", "try_divide(n_echoes, n_words)", 0.04),
)


@dataclass(frozen=True)
class QualitySettings:
    """Quality rules and threshold settings.

    ``tolerance`` is the distance from a quartile to its threshold, in interquartile ranges. Groups
    with fewer than ``min_group_docs`` documents fall back to the merged sketches for their
    language, or to the corpus-wide sketches if the language also has too few documents.
    """

    rules: Sequence[Rule] = RULES
    tolerance: float = 4.0
    min_group_docs: int = 100


def evaluate_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return each row's ``doc_id``, main counts, ``base_failed``, ``kept`` and ``failed_rules``.

    A text fails the base check if it has fewer than 20 words or more than 30 percent of its words
    are in repeated runs. Such texts are rejected and excluded from threshold estimation. Other
    texts are kept if they pass every rule; null metrics and values exactly at a threshold pass.

    Null text has zero words. A null language or source forms its own group. All rows are counted
    and returned, regardless of id or duplicates. Other columns are ignored. Empty input produces
    an empty result.
    """
    doc_stats = checkpoint(
        _with_text_statistics(docs, F.col("doc.doc_id").cast("long").alias("doc_id"))
    )
    thresholds = compute_thresholds(_build_sketches(doc_stats, settings), settings)
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return _apply_rules(doc_stats, thresholds, settings).select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


def filter_by_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns.

    Text statistics are computed twice to avoid shuffling the texts in a join with the results.
    """
    thresholds = compute_thresholds(sketch_quality_metrics(docs, settings), settings)
    return (
        _apply_rules(_with_text_statistics(docs, F.col("doc")), thresholds, settings)
        .filter("kept")
        .select("doc.*")
    )


def sketch_quality_metrics(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Build a sketch per language, source and rule. Sketches can be unioned across batches."""
    return _build_sketches(_with_text_statistics(docs), settings)


def compute_thresholds(
    sketches: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Compute ``<rule>_low`` and ``<rule>_high`` per language and source; null means unbounded."""
    sketches = checkpoint(sketches)

    def compute_quartiles(alias: str, *group_cols: str) -> DataFrame:
        keys = (*group_cols, "rule")
        estimates = estimate_quantiles(
            merge_sketches(sketches, keys), keys, {"lower": 0.25, "upper": 0.75}
        )
        return estimates.select(*keys, F.struct("count", "lower", "upper").alias(alias))

    def add_language_key(df: DataFrame) -> DataFrame:
        return df.withColumn("language", F.struct("lang"))

    quartiles = F.coalesce(
        F.when(F.col("own.count") >= settings.min_group_docs, F.col("own")),
        F.when(F.col("wider.count") >= settings.min_group_docs, F.col("wider")),
        "overall",
    )
    threshold_cols = []
    for rule in settings.rules:
        iqr = F.greatest(quartiles.upper - quartiles.lower, F.lit(rule.least_spread))
        margin = settings.tolerance * iqr
        for side, is_enabled, threshold in (
            ("low", rule.rejects_low, quartiles.lower - margin),
            ("high", rule.rejects_high, quartiles.upper + margin),
        ):
            rule_threshold = F.when(
                (F.col("rule") == rule.name) & F.lit(is_enabled), threshold
            )
            threshold_cols.append(F.max(rule_threshold).alias(f"{rule.name}_{side}"))
    return checkpoint(
        add_language_key(compute_quartiles("own", *GROUP_KEYS))
        .join(
            add_language_key(compute_quartiles("wider", "lang")).drop("lang"),
            ["language", "rule"],
        )
        .join(compute_quartiles("overall"), "rule")
        .groupBy(*GROUP_KEYS)
        .agg(*threshold_cols)
    )


def _with_text_statistics(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    group_cols = [F.col("doc")[name].alias(name) for name in GROUP_KEYS]
    return (
        wrap_in_struct(docs)
        .select(*passthrough_cols, *group_cols, "doc.text")
        .withColumn("statistics", text_statistics("text"))
        .select("*", "statistics.*")
        .drop("text", "statistics")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
    )


def _build_sketches(doc_stats: DataFrame, settings: QualitySettings) -> DataFrame:
    metrics = {
        rule.name: F.expr(rule.measure).cast("double") for rule in settings.rules
    }
    values = doc_stats.filter("NOT base_failed").select(
        *GROUP_KEYS, explode_named_values(metrics, "rule", "value")
    )
    return build_sketches(values, (*GROUP_KEYS, "rule"), "value")


def _apply_rules(
    doc_stats: DataFrame, thresholds: DataFrame, settings: QualitySettings
) -> DataFrame:
    def flag_violation(rule: Rule) -> Column:
        value = F.expr(rule.measure)
        is_outlier = (value < F.col(f"{rule.name}_low")) | (
            value > F.col(f"{rule.name}_high")
        )
        return F.when(is_outlier, rule.name)

    lookup = broadcast_if_small(
        thresholds.withColumnsRenamed({name: f"its_{name}" for name in GROUP_KEYS})
    )
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"its_{name}")) for name in GROUP_KEYS
    ]
    return (
        doc_stats.join(lookup, join_conditions, "left")
        .withColumn(
            "failed_rules",
            F.array_compact(F.array(*map(flag_violation, settings.rules))),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )
