"""Queries that evaluate and calibrate the probabilities in ``prior_scores`` against the labels."""

from pyspark.sql import DataFrame, SparkSession

from ebbtide.ml import calibration, evaluation
from ebbtide.operators import risk, segments
from ebbtide.plans.lineage import Lineage
from ebbtide.session import checkpoint


def _load_labeled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Lineage(spark, data_dir)
    return evaluation.join_scores_with_labels(data.scores, data.labels)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and average precision, along with the base rate."""
    return evaluation.compute_ranking_metrics(_load_labeled_scores(spark, data_dir))


def confusion_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix at thresholds in 1% steps, for threshold tuning."""
    return evaluation.compute_confusion_by_threshold(
        _load_labeled_scores(spark, data_dir)
    )


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1 at the decision threshold."""
    return evaluation.build_classification_report(
        evaluation.compute_confusion_matrix(_load_labeled_scores(spark, data_dir))
    )


def calibration_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed churn rate with the predicted probability in each score band."""
    data = Lineage(spark, data_dir)
    return risk.compute_calibration_by_band(
        data.scores.join(data.labels, "msno", "left")
    )


def score_quality_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking and calibration metrics per segment to find where the scores underperform."""
    data = Lineage(spark, data_dir)
    labeled_scores = data.features.filter("is_churn IS NOT NULL").join(
        data.scores, "msno"
    )
    return evaluation.compute_metrics_by_group(
        segments.with_segments(labeled_scores), ["segment_type", "segment"]
    )


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibrator and return each account's raw and calibrated churn probability."""
    calibrator = calibration.IsotonicCalibrator.fit(
        _load_labeled_scores(spark, data_dir)
    )
    scores = Lineage(spark, data_dir).scores.select("msno", "churn_prob")
    return calibrator.apply(scores, "churn_prob", "calibrated_prob")


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sigmoid (Platt scaling) fit and the Brier score before and after calibration."""
    return calibration.sigmoid_report(checkpoint(_load_labeled_scores(spark, data_dir)))
