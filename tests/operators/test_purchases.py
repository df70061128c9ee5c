"""Test trials, win-backs, plan switches and revenue recognition against hand-computed values."""

from datetime import date

from ebbtide.operators import activity, purchases
from ebbtide.plans import revenue
from tests.comparison import assert_same_rows, collect_as_dict
from tests.samples import make_raw_transaction, make_transactions_df


def test_free_plan_counts_as_trial_only_before_first_payment(spark):
    transactions = make_transactions_df(
        spark,
        make_raw_transaction("converts", 20160101, 20160108, days=7, paid=0),
        make_raw_transaction("converts", 20160109, 20160208),
        make_raw_transaction("cancels", 20160120, 20160127, days=7, paid=0),
        make_raw_transaction("cancels", 20160125, 20160125, cancel=1),
        make_raw_transaction("paid first", 20160101, 20160131),
        make_raw_transaction("paid first", 20160131, 20160301, paid=0),
    )
    assert_same_rows(
        purchases.compute_trial_conversion(transactions),
        [(date(2016, 1, 1), 2, 1, 0.5, 8.0)],
    )


def test_plan_switches_use_longest_plan_per_day(spark):
    transactions = make_transactions_df(
        spark,
        make_raw_transaction("A", 20160101, 20160131),
        make_raw_transaction("A", 20160131, 20160301),
        make_raw_transaction("A", 20160301, 20160331),
        make_raw_transaction("A", 20160301, 20160530, days=90, paid=300),
    )
    expected = [(30, 30, 1, 0.0, 0.5), (30, 90, 1, -49.0, 0.5)]
    assert_same_rows(purchases.count_plan_switches(transactions), expected)


def test_prepaid_revenue_is_recognized_daily(spark):
    transactions = make_transactions_df(
        spark, make_raw_transaction("A", 20160122, 20160311, days=49, paid=490)
    )
    assert_same_rows(
        purchases.compute_revenue_recognition(transactions),
        [
            (date(2016, 1, 1), 490, 100.0, 390.0),
            (date(2016, 2, 1), 0, 290.0, 100.0),
            (date(2016, 3, 1), 0, 100.0, 0.0),
        ],
    )


def test_flagged_payments_are_billed_and_recognized_immediately_if_no_plan_days(spark):
    transactions = make_transactions_df(
        spark,
        make_raw_transaction("no days", 20160131, 20160301, days=0, paid=100),
        make_raw_transaction("unknown days", 20160131, 20160301, days=None, paid=10),
        make_raw_transaction("junk expiry", 20160130, 19700101, days=4, paid=40),
        make_raw_transaction("cancels", 20160130, 20160130, cancel=1),
    )
    assert_same_rows(
        purchases.compute_revenue_recognition(transactions),
        [(date(2016, 1, 1), 150, 130.0, 20.0), (date(2016, 2, 1), 0, 20.0, 0.0)],
    )


def test_month_with_most_zero_day_plans_is_fully_billed(spark, large_dir):
    billed_by_month = collect_as_dict(
        revenue.revenue_recognition(spark, large_dir), "month", "billed"
    )
    assert billed_by_month[date(2015, 10, 1)] == 1_744_127


def test_flagged_payments_count_for_trial_eligibility_and_conversion(spark):
    transactions = make_transactions_df(
        spark,
        make_raw_transaction("paid first", 20160101, 20160131, days=0),
        make_raw_transaction("paid first", 20160201, 20160208, days=7, paid=0),
        make_raw_transaction("converts", 20160201, 19700101, days=7, paid=0),
        make_raw_transaction("converts", 20160211, 19700101),
        make_raw_transaction("no plan", 20160201, 20160208, days=0, paid=0),
    )
    expected = [(date(2016, 2, 1), 1, 1, 1.0, 10.0)]
    assert_same_rows(purchases.compute_trial_conversion(transactions), expected)


def test_winback_rate_excludes_same_day_charges_and_incomplete_windows(spark):
    def make_history(msno, cancel_date, *purchase_dates):
        cancellation = make_raw_transaction(msno, cancel_date, cancel_date, cancel=1)
        return [
            cancellation,
            *(make_raw_transaction(msno, day, day) for day in purchase_dates),
        ]

    transactions = make_transactions_df(
        spark,
        *make_history("same day", 20170110, 20170110),
        *make_history("same day and later", 20170110, 20170110, 20170120),
        *make_history("last day", 20170101, 20170131),
        *make_history("too late", 20170101, 20170201),
        *make_history("just complete", 20170201),
        *make_history("unfinished", 20170202, 20170203),
        *make_history("barely begun", 20170301, 20170302),
    )
    assert_same_rows(
        activity.compute_winback_rates(transactions, last_day=date(2017, 3, 3)),
        [
            (date(2017, 1, 1), 4, 2, 4, 2, 0.5, 20.0),
            (date(2017, 2, 1), 2, 0, 1, 0, 0.0, None),
            (date(2017, 3, 1), 1, 0, 0, 0, None, None),
        ],
    )
