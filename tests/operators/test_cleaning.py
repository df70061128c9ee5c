"""Test casting, rejection and flagging of staged rows. The malformed values are synthetic."""

from datetime import date

from pyspark.sql import functions as F

from ebbtide.defaults import CUTOFF
from ebbtide.operators import cleaning, validation
from tests.comparison import assert_same_rows, collect_as_dict, get_single_row
from tests.samples import make_raw_transaction, make_df, make_transactions_df


def collect_published_transactions(spark, *raw_rows):
    return cleaning.select_published_transactions(
        make_transactions_df(spark, *raw_rows)
    ).collect()


def test_customers_are_billed_accounts_with_cleaned_profile_fields(example):
    assert_same_rows(
        example.customers,
        [
            ("A", 1, 1, "male", 7, date(2015, 1, 1), False),
            ("B", 13, 100, "female", 9, date(2017, 3, 1), False),
            ("C", None, None, None, None, None, True),
            ("D", 5, None, None, 3, date(2016, 2, 29), False),
            *[(msno, *[None] * 6) for msno in "EFGH"],
        ],
    )


def test_deduplication_ignores_source_file_and_formatting(spark):
    original = make_raw_transaction("A", 20170101, 20170131, paid=None, cancel=0)
    duplicate = make_raw_transaction(
        "A", 20170101, 20170131, paid=None, cancel="N", days=" +030", file="late.csv"
    )
    assert collect_published_transactions(
        spark, original, duplicate
    ) == collect_published_transactions(spark, original)


def test_deduplication_keeps_events_differing_only_in_invalid_expiry(spark):
    first, second = collect_published_transactions(
        spark,
        make_raw_transaction("A", 20170101, 19700101),
        make_raw_transaction("A", 20170101, 20361015),
    )
    assert first == second
    assert (first.membership_expire_date, first.expire_date_valid) == (None, False)


def test_rows_with_missing_values_are_kept_with_null_validity_flags(spark):
    (event,) = collect_published_transactions(
        spark, make_raw_transaction("A", None, None, days=None)
    )
    assert (event.expire_date_valid, event.plan_days_valid) == (None, None)


def test_rejected_rows_keep_raw_values_and_report_first_invalid_column(spark):
    two_errors = make_raw_transaction("A", "2017-01-01", 20170131, paid="139.50")
    empty_method = make_raw_transaction("B", 20170101, 20170131, method="")
    castable_outlier = make_raw_transaction(
        "C", 20170101, 19700101, paid=-5, days=0, auto="Y"
    )
    raw_df = make_df(
        spark,
        "raw_transactions",
        [two_errors, two_errors, empty_method, castable_outlier],
    )
    assert_same_rows(
        cleaning.rejected_transactions(raw_df),
        [(*two_errors, "actual_amount_paid")] * 2
        + [(*empty_method, "payment_method_id")],
    )


def test_raw_string_prefilters_match_typed_date_filters(messy):
    billed_df = messy.events.filter(F.col("transaction_date") <= CUTOFF)
    active_df = billed_df.filter(F.col("stated_expire_date") > CUTOFF)
    raw_df = messy.raw_transactions
    assert_same_rows(
        cleaning.cast_and_flag_transactions(
            cleaning.prefilter_billed_by(raw_df, CUTOFF)
        ),
        billed_df,
    )
    assert_same_rows(
        cleaning.cast_and_flag_transactions(
            cleaning.prefilter_active_on(raw_df, [CUTOFF])
        ),
        active_df,
    )


def test_cleaning_summary_accounts_for_all_staged_rows(example):
    counts = validation.compute_row_counts(example.raw_transactions, example.customers)
    assert tuple(get_single_row(validation.build_cleaning_summary(counts))) == (
        14,
        0,
        1,
        13,
        1,
        1,
        8,
        4,
        25.0,
    )


def test_cleaning_checks_pass_on_valid_data_and_fail_on_corrupted_data(example):
    def run_checks(customers, transactions):
        events = validation.aggregate_staged_events(example.raw_transactions)
        return validation.build_cleaning_checks(
            validation.compute_audit_counts(events, customers, transactions)
        )

    baseline_results = collect_as_dict(
        run_checks(example.customers, example.transactions), "check_name", "passed"
    )
    assert len(baseline_results) == 6 and all(baseline_results.values())

    invalid_values = {"bd_clean": F.lit(101), "gender": F.lit("Male")}
    duplicates_df = example.customers.filter("msno IN ('B', 'C')").withColumns(
        invalid_values
    )
    corrupted_df = example.customers.filter("msno <> 'A'").union(duplicates_df)
    assert_same_rows(
        run_checks(corrupted_df, example.events),
        [
            ("customer_count", 9, 8, False),
            ("customer_key_unique", 2, 0, False),
            ("transactions_deduplicated", 14, 13, False),
            ("no_orphans", 4, 0, False),
            ("age_in_range", 2, 0, False),
            ("gender_in_domain", 2, 0, False),
        ],
    )
