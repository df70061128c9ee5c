"""Test that streams match batch results across out-of-order micro-batches and crash recovery."""

from datetime import date

import pytest

from ebbtide.jobs import deliveries, derived
from ebbtide.operators.cleaning import select_published_transactions
from ebbtide.operators.revenue import select_published_months
from ebbtide.plans.sql import render_statement
from ebbtide.sources.staged import stream_staged
from ebbtide.streaming import billing
from ebbtide.streaming.deliveries import start_deliveries_stream
from ebbtide.streaming.runner import STATE_STORE_SETTINGS
from tests import messy_data
from tests.comparison import assert_matches_sql, collect_as_dict
from tests.faults import fail_before_commit
from tests.samples import write_table


@pytest.fixture
def play(spark, tmp_path):
    """Stream the first batch, inject a write failure in the second, then restart and finish."""

    def run(source, batches, start, crash_on):
        def write_batch(index):
            write_table(
                tmp_path / f"{source}.parquet/{index}.parquet", source, batches[index]
            )

        def process_available_batches():
            start(
                stream_staged(spark, str(tmp_path), source, files_per_batch=1)
            ).awaitTermination()

        write_batch(0)
        process_available_batches()
        for index in range(1, len(batches)):
            write_batch(index)
        with fail_before_commit(crash_on):
            process_available_batches()
        process_available_batches()

    return run


@pytest.fixture
def play_bills(play):
    rows = messy_data.transactions()
    batches = [rows[:600], rows[600:1100], rows[1100:]]
    return lambda start, crash_on: play("raw_transactions", batches, start, crash_on)


def test_transactions_stream_and_derived_tables_match_batch(
    warehouse, play_bills, messy_dir
):
    updaters = [derived.update_mrr_monthly, derived.update_daily_billing]
    play_bills(
        lambda df: billing.start_transactions_stream(df, warehouse, updaters),
        "daily_billing",
    )
    results = {
        "clean_transactions": select_published_transactions(
            warehouse.read("transactions")
        ),
        "rejected_transactions": warehouse.read("rejected_transactions"),
        "mrr_monthly": select_published_months(warehouse.read("mrr_monthly")),
        "daily_billing": warehouse.read("daily_billing"),
    }
    for name, result_df in results.items():
        assert_matches_sql(result_df, render_statement(name), messy_dir)


def test_subscription_state_stream_matches_batch(warehouse, play_bills, messy_dir):
    table = "subscription_state"
    play_bills(
        lambda df: billing.start_subscription_state_stream(df, warehouse),
        crash_on=table,
    )
    assert_matches_sql(warehouse.read(table), render_statement(table), messy_dir)


def test_subscription_state_is_isolated_per_as_of_date(spark, warehouse, example):
    def compute_statuses(as_of_date):
        raw_df = billing.read_billing_stream(spark, example.data_dir)
        billing.start_subscription_state_stream(
            raw_df, warehouse, as_of_date
        ).awaitTermination()
        return collect_as_dict(warehouse.read("subscription_state"), "msno", "status")

    expected_january = dict.fromkeys("ABCD", "active")
    assert compute_statuses(date(2017, 1, 31)) == expected_january
    assert (
        compute_statuses(date(2017, 3, 31)).items()
        >= {"C": "churned", "D": "grace"}.items()
    )
    assert compute_statuses(date(2017, 1, 31)) == expected_january


def test_state_store_uses_rocksdb_without_leaking_session_config(
    spark, warehouse, example
):
    raw_df = billing.read_billing_stream(spark, example.data_dir)
    query = billing.start_subscription_state_stream(raw_df, warehouse)
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert (
        state_operator.customMetrics["rocksdbPutCount"]
        >= state_operator.numRowsUpdated
        > 0
    )


def test_cancellation_alerts_stream_matches_batch(
    warehouse, play_bills, messy, messy_dir
):
    table = "cancellation_alerts"
    play_bills(
        lambda df: billing.start_cancellations_stream(df, messy.scores, warehouse),
        table,
    )
    assert_matches_sql(warehouse.read(table), render_statement(table), messy_dir)


def test_deliveries_stream_matches_batch(warehouse, play, messy_dir):
    lines = messy_data.feed_lines()
    file_names = sorted({line[0] for line in lines})
    batches = [
        [line for line in lines if line[0] in file_names[offset::3]]
        for offset in range(3)
    ]
    play(
        "feed_lines",
        batches,
        lambda df: start_deliveries_stream(df, warehouse),
        "feed_quarantine",
    )
    columns = ("file_name", "feed_kind", "accepted", "loaded_rows", "quarantined_lines")
    status_df = deliveries.delivery_status(warehouse).select(*columns)
    assert_matches_sql(status_df, render_statement("delivery_status"), messy_dir)
    staged_df = warehouse.read("feed_transactions")
    assert_matches_sql(
        staged_df, render_statement("stage_feed_transactions"), messy_dir
    )
