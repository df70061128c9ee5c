"""Tests for the business metrics snapshot history."""

from datetime import date, datetime

import pytest

from ebbtide.jobs import metrics, serving
from ebbtide.plans.revenue import business_metrics_snapshot
from tests.comparison import assert_same_rows, get_single_row
from tests.faults import fail_before_commit

JANUARY = date(2017, 1, 31)
FEBRUARY = date(2017, 2, 28)
MONDAY = datetime(2017, 4, 3, 8)
TUESDAY = datetime(2017, 4, 4, 8)


@pytest.fixture
def cleaned(warehouse, example):
    return warehouse.with_inputs(
        transactions=example.transactions, customers=example.customers
    )


def test_snapshot_atomically_overwrites_only_requested_dates(cleaned, example):
    metrics.snapshot_metrics(cleaned, [JANUARY, FEBRUARY], MONDAY)
    corrected = cleaned.with_inputs(
        transactions=example.transactions.filter("msno <> 'A'")
    )
    with fail_before_commit("business_metrics"):
        metrics.snapshot_metrics(corrected, [FEBRUARY], TUESDAY)
    history_df = metrics.snapshot_metrics(corrected, [JANUARY, JANUARY], TUESDAY)
    assert_same_rows(
        history_df.select("as_of_date", "active_customers", "computed_at"),
        [(JANUARY, 2, TUESDAY), (FEBRUARY, 5, MONDAY)],
    )
    assert get_single_row(serving.get_latest_metrics(cleaned)).as_of_date == FEBRUARY


def test_subscription_values_are_available_to_downstream_jobs(spark, cleaned, example):
    metrics.snapshot_metrics(cleaned)
    assert_same_rows(cleaned.read("subscription_value"), example.value)
    business_metrics_snapshot(spark, example.data_dir)
    assert_same_rows(spark.table("subscription_value"), example.value)


def test_latest_metrics_are_empty_without_history(warehouse):
    assert serving.get_latest_metrics(warehouse, assumed_cac=500).collect() == []
