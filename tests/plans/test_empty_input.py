"""Test that reports with a fixed set of rows return all of them on empty input."""

import pytest

from ebbtide.plans import (
    cleaning,
    dashboard,
    evaluation,
    features,
    labels,
    profiling,
    revenue,
)

EXPECTED_ROW_COUNTS = {
    cleaning.cleaning_summary: 1,
    dashboard.build_and_export_marts: 7,
    evaluation.confusion_by_threshold: 101,
    evaluation.per_class_report: 5,
    evaluation.ranking_metrics: 1,
    features.feature_drift: 21,
    features.feature_leakage_screen: 50,
    labels.label_coverage: 1,
    profiling.column_profile: 17,
    profiling.duplicate_profile: 2,
    profiling.key_uniqueness_report: 3,
    revenue.daily_mrr_series: 821,
    revenue.mrr_movements: 27,
    revenue.mrr_reconciliation: 27,
    revenue.subscriber_base_projection: 125,
}


@pytest.mark.parametrize("query", EXPECTED_ROW_COUNTS)
def test_report_has_expected_row_count_on_empty_input(spark, empty_dir, query):
    assert len(query(spark, empty_dir).collect()) == EXPECTED_ROW_COUNTS[query]
