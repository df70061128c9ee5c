"""Test isotonic and sigmoid calibration against NumPy, and metrics against hand-computed values."""

import numpy as np
import pytest

from ebbtide.ml import evaluation
from ebbtide.plans.evaluation import isotonic_calibration, sigmoid_calibration
from ebbtide.plans.lineage import Lineage
from tests.comparison import assert_same_rows, collect_as_dict, get_single_row
from tests.samples import make_df

SAMPLE_SCORE_LABEL_PAIRS = [(0.1, False), (0.4, False), (0.35, True), (0.8, True)]


def make_labeled_pairs_df(spark, rows):
    return make_df(spark, "churn_prob double, is_churn boolean", rows)


def collect_scores_and_labels(data):
    return np.array(
        evaluation.join_scores_with_labels(data.scores, data.labels).collect(), float
    ).T


def brute_force_isotonic_regression(probabilities, labels):
    """Return the distinct probabilities and their isotonic fit, using the max-min formula."""
    points, point_indices = np.unique(probabilities, return_inverse=True)
    cum_counts = np.cumsum([0, *np.bincount(point_indices)])
    cum_positives = np.cumsum([0, *np.bincount(point_indices, labels)])

    def min_interval_mean(start, i):
        return min(
            (cum_positives[i + 1 :] - cum_positives[start])
            / (cum_counts[i + 1 :] - cum_counts[start])
        )

    return points, [
        max(min_interval_mean(start, i) for start in range(i + 1))
        for i in range(len(points))
    ]


def assert_optimal_sigmoid_fit(report, probabilities, labels):
    """Assert that the fit minimizes cross-entropy and reports the correct count and Brier scores.

    Cross-entropy is convex, so a zero gradient implies a global minimum.
    """
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    calibrated = 1 / (1 + np.exp(-(report.slope * probabilities + report.intercept)))
    residuals = calibrated - targets
    assert [residuals.mean(), (residuals * probabilities).mean()] == pytest.approx(
        [0, 0], abs=1e-10
    )
    assert report.pairs == len(labels)
    assert report.brier_before == pytest.approx(((probabilities - labels) ** 2).mean())
    assert report.brier_after == pytest.approx(((calibrated - labels) ** 2).mean())


@pytest.fixture(params=["small_dir", "messy_dir"])
def data(request, spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    return Lineage(spark, request.getfixturevalue(request.param))


def test_isotonic_calibration_matches_interpolated_brute_force_fit(spark, data):
    points, fitted = brute_force_isotonic_regression(*collect_scores_and_labels(data))
    scores = collect_as_dict(data.scores, "msno", "churn_prob")
    expected = [
        (msno, p, float(np.interp(p, points, fitted))) for msno, p in scores.items()
    ]
    assert_same_rows(isotonic_calibration(spark, data.data_dir), expected)


def test_sigmoid_calibration_converges(spark, data):
    report = get_single_row(sigmoid_calibration(spark, data.data_dir))
    assert_optimal_sigmoid_fit(report, *collect_scores_and_labels(data))


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (SAMPLE_SCORE_LABEL_PAIRS, (4, 2, 0.5, 0.75, 5 / 6)),
        ([(0.3, True), (0.3, False)], (2, 1, 0.5, 0.5, 0.5)),
        ([(0.3, True)], (1, 1, 1.0, None, 1.0)),
        ([(0.3, False)], (1, 0, 0.0, None, None)),
    ],
)
def test_ranking_metrics(spark, rows, expected):
    assert_same_rows(
        evaluation.compute_ranking_metrics(make_labeled_pairs_df(spark, rows)),
        [expected],
    )


def test_confusion_matrix_predicts_positive_only_at_or_above_threshold(spark):
    at_threshold = [(percent / 100, True) for percent in range(101)]
    below_threshold = [
        (float(np.nextafter(percent / 100, 0)), False) for percent in range(1, 101)
    ]
    assert_same_rows(
        evaluation.compute_confusion_by_threshold(
            make_labeled_pairs_df(spark, at_threshold + below_threshold)
        ),
        [
            (percent, percent, 100 - percent, percent, 101 - percent)
            for percent in range(101)
        ],
    )
