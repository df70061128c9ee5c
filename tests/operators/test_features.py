"""Test feature values, data leakage, and invariance to duplicates and row order."""

from datetime import date

from pyspark.sql import functions as F

from ebbtide.operators import cleaning, features
from tests.comparison import assert_same_rows, get_single_row
from tests.samples import make_raw_transaction, make_transactions_df


def test_example_features_match_expected_values(example):
    rows = {row.msno: row for row in example.features.collect()}
    assert sorted(rows) == list("ABCDEFH")
    assert (rows["A"].n_tx, rows["A"].tenure_days, rows["A"].total_paid) == (2, 44, 298)
    assert (rows["B"].account_age_days, rows["B"].avg_discount) == (-1, 47.0)
    assert (rows["D"].avg_plan_days, rows["D"].avg_monthly_value) == (15.0, 149.0)
    assert (rows["E"].days_to_expiry, rows["E"].last_is_cancel) == (-9, 1)
    assert (rows["F"].days_to_expiry, rows["F"].n_promo_tx) == (None, 1)
    assert (rows["H"].last_paid, rows["H"].n_payment_methods) == (180, 2)
    assert tuple(get_single_row(features.summarize_features(example.features))) == (
        7,
        4,
        27,
    )


def test_transactions_after_cutoff_do_not_leak_into_features(messy):
    cutoff = date(2016, 2, 29)
    as_of_cutoff_df = messy.transactions.filter(F.col("transaction_date") <= cutoff)
    assert_same_rows(
        features.customer_features(messy.customers, messy.transactions, cutoff),
        features.customer_features(messy.customers, as_of_cutoff_df, cutoff),
    )


def test_features_are_invariant_to_duplicates_and_row_order(messy):
    duplicated_df = messy.raw_transactions.union(messy.raw_transactions).repartition(5)
    result_df = features.customer_features(
        messy.customers, cleaning.clean_transactions(duplicated_df)
    )
    assert_same_rows(result_df, messy.features)


def test_nulls_in_last_transaction_are_not_forward_filled(spark):
    raw_rows = [
        make_raw_transaction("A", 20170101, 20170401),
        make_raw_transaction("A", 20170201, None, paid=None, auto=None),
    ]
    result_df = features.build_last_transaction_features(
        make_transactions_df(spark, *raw_rows)
    )
    assert_same_rows(result_df, [("A", 30, None, None, 0, 41, None)])
