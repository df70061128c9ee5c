"""Tests for the cleaning job and its data quality checks."""

import logging

import pytest

from ebbtide.defaults import SOURCE_FILES
from ebbtide.errors import DataError
from ebbtide.jobs import cleaning, derived
from tests.comparison import assert_same_rows, collect_as_dict
from tests.faults import fail_before_commit
from tests.samples import make_raw_transaction, make_df

VALID_TRANSACTION = make_raw_transaction("A", 20170101, 20170131)
# Synthetic row with an invalid date (February 31).
INVALID_DATE_TRANSACTION = make_raw_transaction("B", 20170231, 20170331)


@pytest.fixture
def staged(warehouse, example):
    return warehouse.with_inputs(**example.inputs(*SOURCE_FILES))


def test_rerun_after_failure_produces_expected_tables(staged, example, caplog):
    with fail_before_commit("transactions"):
        cleaning.rebuild_and_validate(staged)
    with caplog.at_level(logging.INFO, "ebbtide"):
        assert all(
            collect_as_dict(
                cleaning.rebuild_and_validate(staged), "check_name", "passed"
            ).values()
        )
    assert_same_rows(staged.read("transactions"), example.transactions)
    assert_same_rows(staged.read("customers"), example.customers)
    assert "duplicate_rows=1" in caplog.text and "churn_pct=25.0" in caplog.text


def test_invalid_row_is_quarantined_and_raises_only_in_strict_mode(spark, staged):
    job = staged.with_inputs(
        raw_transactions=make_df(
            spark, "raw_transactions", [VALID_TRANSACTION, INVALID_DATE_TRANSACTION]
        )
    )
    with pytest.raises(DataError, match="cannot be typed"):
        cleaning.build_transactions(job, strict=True)
    assert not job.table("transactions").exists()
    assert cleaning.build_transactions(job).count() == 1
    assert_same_rows(
        job.read("rejected_transactions"),
        [(*INVALID_DATE_TRANSACTION, "transaction_date")],
    )


def test_null_and_duplicate_ids_are_rejected_before_write(spark, staged, example):
    null_id_df = make_df(
        spark, "raw_transactions", [make_raw_transaction(None, 20170101, 20170131)]
    )
    duplicate_members_df = example.raw_members.union(example.raw_members)
    for invalid_inputs in (
        {"raw_transactions": null_id_df},
        {"raw_members": duplicate_members_df},
    ):
        with pytest.raises(DataError, match="null or repeated"):
            cleaning.build_customers(staged.with_inputs(**invalid_inputs))
    duplicate_customers_df = example.customers.union(example.customers)
    job = staged.with_inputs(
        customers=duplicate_customers_df, transactions=example.history
    )
    with pytest.raises(DataError, match="repeated"):
        derived.update_features(job)
    assert (
        not staged.table("customers").exists()
        and not staged.table("customer_features").exists()
    )


def test_failed_quality_check_raises_data_error(staged, example):
    job = staged.with_inputs(raw_members=example.raw_members.replace("male", "Male"))
    with pytest.raises(DataError, match="gender_in_domain"):
        cleaning.clean_or_fail(job)
