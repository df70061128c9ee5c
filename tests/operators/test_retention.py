"""Test cohort retention, subscription spells and churn labels derived from renewals."""

from calendar import monthrange
from datetime import date, timedelta

from ebbtide.functions.dates import month_start
from ebbtide.operators import cohorts, labels, spells
from ebbtide.operators.subscriptions import subscription_value
from tests.comparison import assert_same_rows, collect_as_dict
from tests.samples import make_raw_transaction, make_df, make_transactions_df


def add_one_month(day: date) -> date:
    year = day.year + day.month // 12
    month = day.month % 12 + 1
    return date(year, month, min(day.day, monthrange(year, month)[1]))


def test_last_step_month_matches_iterative_month_addition(spark):
    days = [date(2015, 1, 1) + timedelta(offset) for offset in range(1200)]
    boundary_days = [day for day in days if day.day in (1, 27, 28, 29, 30, 31)]
    intervals = [
        (start, end)
        for start in boundary_days[:140]
        for end in boundary_days
        if start < end
    ]
    result_df = cohorts.with_step_months(
        make_df(spark, "start_d date, end_d date", intervals)
    )
    for start, end, month in result_df.select(
        "start_d", "end_d", month_start("last_step")
    ).collect():
        step_date = start
        while add_one_month(step_date) < end:
            step_date = add_one_month(step_date)
        assert month == step_date.replace(day=1), (start, end)


def test_cohort_retention_is_relative_to_first_month_active_customers(example):
    january, february, march = (date(2017, month, 1) for month in (1, 2, 3))
    assert_same_rows(
        cohorts.cohort_retention(example.transactions),
        [
            (january, 0, 3, 3, 100.0),
            (january, 1, 3, 3, 100.0),
            (january, 2, 2, 3, 66.7),
            (january, 3, 1, 3, 33.3),
            (february, 0, 2, 2, 100.0),
            (february, 1, 1, 2, 50.0),
            (march, 0, 1, 1, 100.0),
        ],
    )


def test_new_spell_starts_only_when_gap_exceeds_30_days(spark):
    transactions = make_transactions_df(
        spark,
        make_raw_transaction("A", 20160301, 20160401),
        make_raw_transaction("A", 20160501, 20160601),
        make_raw_transaction("A", 20160702, 20160801),
    )
    assert_same_rows(
        spells.build_subscription_spells(subscription_value(transactions)),
        [
            ("A", 1, date(2016, 3, 1), date(2016, 6, 1), 2, None),
            ("A", 2, date(2016, 7, 2), date(2016, 8, 1), 1, 31),
        ],
    )


def test_censored_spells_leave_risk_set_without_lowering_survival(spark):
    transactions = make_transactions_df(
        spark,
        make_raw_transaction("lost early", 20160101, 20160111),
        make_raw_transaction("in grace", 20170301, 20170321),
        make_raw_transaction("lost late", 20170130, 20170301),
        make_raw_transaction("running", 20170219, 20171231),
    )
    curve = spells.compute_survival_curve(
        spells.build_subscription_spells(subscription_value(transactions))
    )
    assert collect_as_dict(curve, "duration_days", "survival") == {
        10: 0.75,
        20: 0.75,
        30: 0.375,
        40: 0.375,
    }


def test_renewal_requires_valid_purchase_extending_membership_within_grace_period(
    spark,
):
    next_transactions = {
        "early": make_raw_transaction("early", 20160601, 20160710),
        "last day": make_raw_transaction("last day", 20160710, 20160810),
        "too late": make_raw_transaction("too late", 20160711, 20160811),
        "cancelled": make_raw_transaction("cancelled", 20160610, 20160710, cancel=1),
        "no days": make_raw_transaction("no days", 20160610, 20160710, days=0),
        "no longer": make_raw_transaction("no longer", 20160605, 20160610),
    }
    expiring_in_june = [
        make_raw_transaction(msno, 20160510, 20160610) for msno in next_transactions
    ]
    transactions = make_transactions_df(
        spark, *expiring_in_june, *next_transactions.values()
    )
    june_labels = labels.derive_renewal_gap_labels(
        transactions, date(2016, 6, 1), date(2016, 6, 1)
    )
    renewal_dates = {"early": date(2016, 6, 1), "last day": date(2016, 7, 10)}
    assert (
        collect_as_dict(june_labels, "msno", "renewal_date")
        == dict.fromkeys(next_transactions) | renewal_dates
    )
