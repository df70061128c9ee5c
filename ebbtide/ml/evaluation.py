"""Exact evaluation metrics for churn probabilities.

Throughout, *predictions* are rows with a ``churn_prob`` in [0, 1] and a non-null ``is_churn``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide import defaults
from ebbtide.operators.frames import (
    explode_named_values,
    combine_aggregates,
    union_by_name,
    sum_or_zero,
)
from ebbtide.operators.ordering import with_running_totals


def join_scores_with_labels(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return predictions for the accounts that have both a score and a label."""
    return scores.join(labels, "msno").select("churn_prob", "is_churn")


def count_by_probability(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct probability, merging ties into one row."""
    return predictions.groupBy(*by, "churn_prob").agg(
        F.count_if("is_churn").alias("positives"),
        F.count_if(~F.col("is_churn")).alias("negatives"),
    )


def compute_metrics_by_group(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ranking metrics, mean probability and Brier score for each group."""
    return compute_metrics_from_counts(count_by_probability(predictions, by), by)


def compute_metrics_from_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ``compute_metrics_by_group`` metrics from ``count_by_probability`` output."""
    curve = with_running_totals(
        counts,
        {"positives": F.col("positives"), "negatives": F.col("negatives")},
        order_by=[F.desc("churn_prob")],
        by=by,
    )
    # Each negative forms a concordant pair with every higher-scored positive; ties count as half.
    concordant_pairs = F.expr("sum(negatives * (running_positives - positives / 2))")
    precision = F.expr("running_positives / (running_positives + running_negatives)")
    probability_sum = F.expr("sum((positives + negatives) * churn_prob)")
    squared_error_sum = F.expr(
        "sum(positives * pow(1 - churn_prob, 2) + negatives * pow(churn_prob, 2))"
    )
    positives = sum_or_zero("positives")
    negatives = sum_or_zero("negatives")
    return curve.groupBy(*by).agg(
        (positives + negatives).alias("pairs"),
        positives.alias("positives"),
        F.try_divide(positives, positives + negatives).alias("base_rate"),
        F.try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
            "roc_auc"
        ),
        F.try_divide(F.sum(F.col("positives") * precision), positives).alias(
            "average_precision"
        ),
        F.try_divide(probability_sum, positives + negatives).alias("avg_churn_prob"),
        F.try_divide(squared_error_sum, positives + negatives).alias("brier"),
    )


def compute_ranking_metrics(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC and average precision without binning.

    Average precision is a step-wise sum, unlike Spark's trapezoidal ``areaUnderPR``.
    """
    return compute_metrics_by_group(predictions, by=()).drop("avg_churn_prob", "brier")


def compute_confusion_matrix(
    predictions: DataFrame, threshold: float = defaults.DECISION_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix, predicting churn at or above ``threshold``."""
    return predictions.withColumn(
        "predicted", F.col("churn_prob") >= threshold
    ).selectExpr(
        "count_if(NOT predicted AND NOT is_churn) AS tn",
        "count_if(predicted AND NOT is_churn) AS fp",
        "count_if(NOT predicted AND is_churn) AS fn",
        "count_if(predicted AND is_churn) AS tp",
    )


def compute_confusion_by_threshold(predictions: DataFrame) -> DataFrame:
    """Compute the confusion matrix at each whole-percent threshold from a single histogram."""
    probability = F.col("churn_prob")
    # In floating point 100 * 0.29 is just below 29, so round, then compare with the threshold.
    nearest_pct = F.rint(probability * 100).cast("int")
    floor_pct = nearest_pct - (probability < nearest_pct / 100).cast("int")
    thresholds = predictions.sparkSession.range(101, numPartitions=1).selectExpr(
        "int(id) threshold_pct"
    )
    cumulative_window = Window.orderBy(F.desc("threshold_pct"))
    global_window = Window.partitionBy()
    return (
        union_by_name(
            [
                predictions.select(floor_pct.alias("threshold_pct"), "is_churn"),
                thresholds,
            ]
        )
        .groupBy("threshold_pct")
        .agg(
            F.count_if("is_churn").alias("yes"),
            F.count_if(~F.col("is_churn")).alias("no"),
        )
        .select(
            "threshold_pct",
            (
                F.sum("no").over(global_window) - F.sum("no").over(cumulative_window)
            ).alias("tn"),
            F.sum("no").over(cumulative_window).alias("fp"),
            (
                F.sum("yes").over(global_window) - F.sum("yes").over(cumulative_window)
            ).alias("fn"),
            F.sum("yes").over(cumulative_window).alias("tp"),
        )
    )


def build_classification_report(confusion: DataFrame) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and averages.

    Ratios with a zero denominator are reported as 0.
    """

    def safe_divide(numerator: str, denominator: str) -> str:
        return f"nvl(try_divide({numerator}, {denominator}), 0D)"

    def build_class_metrics(tp: str, fp: str, fn: str) -> list[str]:
        return [
            safe_divide(tp, f"{tp} + {fp}"),
            safe_divide(tp, f"{tp} + {fn}"),
            safe_divide(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
        ]

    neg_support = "(tn + fp)"
    pos_support = "(tp + fn)"
    total = "(tn + fp + fn + tp)"
    neg_metrics = build_class_metrics("tn", "fn", "fp")
    pos_metrics = build_class_metrics("tp", "fp", "fn")
    metric_pairs = list(zip(neg_metrics, pos_metrics))
    weighted = [
        safe_divide(f"{neg} * {neg_support} + {pos} * {pos_support}", total)
        for neg, pos in metric_pairs
    ]
    rows = {
        "0": [*neg_metrics, neg_support],
        "1": [*pos_metrics, pos_support],
        "accuracy": ["NULL", "NULL", safe_divide("tn + tp", total), total],
        "macro avg": [*[f"({neg} + {pos}) / 2" for neg, pos in metric_pairs], total],
        "weighted avg": [*weighted, total],
    }
    cells = ", ".join(f"'{name}', {', '.join(values)}" for name, values in rows.items())
    columns = "row_name, precision_value, recall_value, f1_value, support"
    return confusion.selectExpr(f"stack({len(rows)}, {cells}) AS ({columns})")


def evaluate_holdout(customers: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row of metrics for materialized ``predictions`` held out of labeled ``customers``."""
    labeled_count = customers.selectExpr("count(is_churn) AS labeled_rows")
    return combine_aggregates(
        labeled_count,
        compute_ranking_metrics(predictions),
        compute_confusion_matrix(predictions),
    ).selectExpr(
        "labeled_rows",
        "pairs AS test_rows",
        "base_rate",
        "roc_auc",
        "average_precision",
        "tn",
        "fp",
        "fn",
        "tp",
        "try_divide(tn + tp, pairs) AS accuracy",
    )


def evaluate_challenger(scores: DataFrame) -> DataFrame:
    """Return one row comparing ``challenger_prob`` with ``prior_prob`` on the same labeled rows.

    The challenger is ``promoted`` if its ROC AUC is strictly higher and its Brier score no worse.
    """
    prob_cols = {model: F.col(f"{model}_prob") for model in ("prior", "challenger")}
    predictions = scores.select(
        "is_churn", explode_named_values(prob_cols, "side", "churn_prob")
    )
    metrics = compute_metrics_by_group(predictions, ["side"])
    metric_cols = [
        F.max(F.when(F.col("side") == model, F.col(metric))).alias(f"{model}_{metric}")
        for model in prob_cols
        for metric in ("roc_auc", "brier")
    ]
    is_better = "challenger_roc_auc > prior_roc_auc AND challenger_brier <= prior_brier"
    row_count = F.coalesce(F.max("pairs"), F.lit(0)).alias("compared_rows")
    return metrics.agg(row_count, *metric_cols).withColumn(
        "promoted", F.expr(f"({is_better}) IS TRUE")
    )
