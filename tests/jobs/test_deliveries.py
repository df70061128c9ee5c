"""Test that incremental ingestion of deliveries matches a full rebuild."""

import logging
from datetime import date

import pytest

from ebbtide.defaults import SOURCE_FILES
from ebbtide.jobs import cleaning as cleaning_job
from ebbtide.jobs import deliveries, derived
from ebbtide.operators import activity, cleaning, features, merging, revenue
from ebbtide.operators.subscriptions import subscription_value
from ebbtide.schemas import MEMBER_FIELDS, TRANSACTION_FIELDS
from ebbtide.session import checkpoint
from tests.comparison import assert_same_rows, collect_as_dict, get_single_row
from tests.faults import fail_before_commit
from tests.samples import (
    make_raw_transaction,
    make_delivery,
    make_df,
    make_transactions_df,
)
from tests.scans import capture_file_scans

DOWNSTREAM_JOBS = (
    derived.update_customers,
    derived.update_features,
    derived.update_mrr_monthly,
    derived.update_daily_billing,
)


def stage_feed_lines(warehouse, lines):
    return deliveries.stage_deliveries(
        warehouse, make_df(warehouse.spark, "feed_lines", lines)
    )


def append(warehouse, *transactions):
    deliveries.append_new_events(
        warehouse, make_df(warehouse.spark, "raw_transactions", transactions)
    )


def test_redelivered_file_replaces_its_previous_rows(warehouse):
    def stage_and_get_status(*lines):
        stage_feed_lines(
            warehouse, make_delivery("transactions_1.csv", TRANSACTION_FIELDS, *lines)
        )
        status = get_single_row(deliveries.delivery_status(warehouse))
        return status.accepted, status.loaded_rows, status.quarantined_lines

    record = make_raw_transaction("A", 20170401, 20170501)[:-1]
    assert stage_and_get_status(record, record, record) == (True, 3, 0)
    assert stage_and_get_status(record, "cut short") == (False, 0, 3)
    assert stage_and_get_status(record) == (True, 1, 0)


def test_failed_and_retried_merges_match_full_rebuild(warehouse, messy):
    job = warehouse.with_inputs(**messy.inputs(*SOURCE_FILES))
    cleaning_job.build_transactions(job)
    staged_df = deliveries.stage_deliveries(job, messy.feed_lines)["transactions"]

    def merge_and_refresh(file_name):
        deliveries.merge_transactions(
            job, staged_df.filter(staged_df["_source_file"] == file_name)
        )
        for downstream_job in DOWNSTREAM_JOBS:
            downstream_job(job)

    merge_and_refresh("transactions_2.csv")
    with fail_before_commit("mrr_monthly"):
        merge_and_refresh("transactions_1.csv")
    merge_and_refresh("transactions_1.csv")

    delivered_df = staged_df.filter(merging.has_account()).drop("line_no")
    rebuilt_df = checkpoint(
        cleaning.clean_transactions(messy.raw_transactions.union(delivered_df))
    )
    customers_df = cleaning.build_customers(rebuilt_df, messy.profiles, messy.labels)
    expected_mrr_df = revenue.mrr_monthly(subscription_value(rebuilt_df))
    assert_same_rows(job.read("transactions"), rebuilt_df)
    assert_same_rows(
        job.read("rejected_feed_transactions"), merging.get_rejected_records(staged_df)
    )
    assert_same_rows(job.read("customers"), customers_df)
    assert_same_rows(
        job.read("customer_features"),
        features.customer_features(customers_df, rebuilt_df),
    )
    assert_same_rows(
        revenue.select_published_months(job.read("mrr_monthly")), expected_mrr_df
    )
    assert_same_rows(job.read("daily_billing"), activity.daily_billing(rebuilt_df))


def test_late_event_retracts_mrr_for_superseded_months(warehouse):
    def append_and_get_mrr(transaction):
        append(warehouse, transaction)
        derived.update_mrr_monthly(warehouse)
        return collect_as_dict(warehouse.read("mrr_monthly"), "month", "mrr")

    january, february, march = (date(2016, month, 1) for month in (1, 2, 3))
    quarterly_transaction = make_raw_transaction(
        "A", 20160101, 20160331, days=90, paid=300
    )
    assert append_and_get_mrr(quarterly_transaction) == {
        january: 100,
        february: 100,
        march: 100,
    }
    assert append_and_get_mrr(
        make_raw_transaction("A", 20160201, 20160202, paid=None)
    ) == {january: 100, february: None}


def test_update_is_noop_without_new_data_and_rebuilds_when_settings_change(warehouse):
    append(warehouse, make_raw_transaction("A", 20160101, 20160331))
    derived.update_mrr_monthly(warehouse)
    derived.update_mrr_monthly(warehouse)
    assert warehouse.table("mrr_monthly").superseded() == []
    derived.update_mrr_monthly(warehouse, last_month=date(2016, 1, 1))
    assert get_single_row(warehouse.read("mrr_monthly")).month == date(2016, 1, 1)


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1, 0)])
def test_upsert_keeps_latest_member_record_regardless_of_arrival_order(
    warehouse, example, order
):
    def make_member_record(msno, city):
        return (msno, city, "1", "male", "7", "20150101")

    files = [
        make_delivery(
            "members_1.csv",
            MEMBER_FIELDS,
            *[make_member_record(msno, "2") for msno in ("A", "N", "")],
        ),
        make_delivery(
            "members_2.csv",
            MEMBER_FIELDS,
            *map(make_member_record, "ABNN", ["01", "3", "3", None]),
        ),
    ]
    job = warehouse.with_inputs(raw_members=example.raw_members)
    for file_index in order:
        profiles_df = deliveries.upsert_profiles(
            job, stage_feed_lines(job, files[file_index])["members"]
        )
    assert_same_rows(
        profiles_df.select("msno", "city", "change_type", "source_file"),
        [
            ("A", 1, "unchanged", "members_2.csv"),
            ("B", 3, "updated", "members_2.csv"),
            ("C", None, "unchanged", "members_v3.csv"),
            ("D", 5, "unchanged", "members_v3.csv"),
            ("N", None, "inserted", "members_2.csv"),
            ("Z", 4, "unchanged", "members_v3.csv"),
        ],
    )


def test_single_day_delivery_scans_only_files_for_affected_months(
    spark, warehouse, example
):
    job = warehouse.with_inputs(**example.inputs("raw_members", "raw_train"))
    history = [
        make_raw_transaction(msno, day, day + 100)
        for msno in "AB"
        for day in range(20160110, 20161111, 100)
    ]
    new_transaction = make_raw_transaction("A", 20161120, 20161125, days=5, paid=10)

    def append_and_refresh(*transactions):
        append(job, *transactions)
        for downstream_job in DOWNSTREAM_JOBS:
            downstream_job(job)

    append_and_refresh(*history)
    with capture_file_scans(spark) as files_read:
        append_and_refresh(new_transaction)
    # Each table has eleven files. Scans are pruned to November and the new file for transactions,
    # and to November and December for the billing timeline.
    assert max(files_read("/transactions")) == max(files_read("/billing_timeline")) == 2

    rebuilt_df = checkpoint(make_transactions_df(spark, *history, new_transaction))
    expected_mrr_df = revenue.mrr_monthly(subscription_value(rebuilt_df))
    assert_same_rows(
        revenue.select_published_months(job.read("mrr_monthly")), expected_mrr_df
    )
    expected_features_df = features.customer_features(job.read("customers"), rebuilt_df)
    assert_same_rows(job.read("customer_features"), expected_features_df)
    job.table("customer_features").compact()
    assert collect_as_dict(
        derived.get_features_with_refresh_flag(job), "msno", "refreshed"
    ) == {"A": True, "B": False}


def test_incremental_updates_do_not_reactivate_superseded_plan(spark, warehouse):
    transactions = [
        make_raw_transaction("A", 20160101, 20161231, days=365, paid=3650),
        make_raw_transaction("A", 20160301, 20160308, days=7, paid=7),
        make_raw_transaction("A", 20160901, 20160905),
        make_raw_transaction("A", 20160301, 20161001, days=210, paid=420),
        make_raw_transaction("A", 20160930, 20161015),
    ]
    for transaction in transactions:
        append(warehouse, transaction)
        derived.update_mrr_monthly(warehouse)
    expected_mrr_df = revenue.mrr_monthly(
        subscription_value(make_transactions_df(spark, *transactions))
    )
    assert_same_rows(
        revenue.select_published_months(warehouse.read("mrr_monthly")), expected_mrr_df
    )


def test_incremental_updates_use_same_label_file_as_cleaning(warehouse, example):
    job = warehouse.with_inputs(**example.inputs(*SOURCE_FILES))
    without_customer_e_df = example.raw_transactions.filter("msno <> 'E'")
    cleaning_job.rebuild_and_validate(
        job.with_inputs(raw_transactions=without_customer_e_df), label_file="train.csv"
    )
    derived.update_features(job)
    for msno in "AE":
        append(job, make_raw_transaction(msno, 20170220, 20170320))
        derived.update_customers(job)
        derived.update_features(job)
    refreshed_df = job.read("customer_features")
    derived.update_features(job, rebuild=True)
    assert_same_rows(refreshed_df, job.read("customer_features"))
    labels = collect_as_dict(
        refreshed_df.filter("is_churn IS NOT NULL"), "msno", "is_churn"
    )
    assert labels == dict.fromkeys("ACE", True)


def test_all_rejected_files_are_reported(warehouse, caplog):
    file_names = [f"transactions_{index}.csv" for index in range(150)]
    with caplog.at_level(logging.INFO, "ebbtide"):
        stage_feed_lines(
            warehouse,
            [
                line
                for name in file_names
                for line in make_delivery(name, "wrong,header")
            ],
        )
    assert all(f"file_name={name}," in caplog.text for name in file_names)
    assert "refused files: 150," in caplog.text
    assert deliveries.get_rejected_files(warehouse).count() == 150
