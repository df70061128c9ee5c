"""Test revenue metrics against hand-computed values and reconcile them across reports."""

from datetime import date
from decimal import Decimal

import pytest

from ebbtide.defaults import CUTOFF, HISTORY_END, HISTORY_START
from ebbtide.functions.dates import month_ends
from ebbtide.operators import movements, revenue, subscriptions
from tests.comparison import assert_same_rows, collect_as_dict, get_single_row
from tests.samples import make_raw_transaction, make_df, make_transactions_df


def value_of(spark, *raw_rows):
    return subscriptions.subscription_value(make_transactions_df(spark, *raw_rows))


def test_latest_unexpired_plan_is_active_even_after_cancellation(example):
    expected = {"A": 149, "B": Decimal("133.3333"), "D": 149, "E": 149, "H": 180}
    assert collect_as_dict(example.active, "msno", "monthly_value") == expected


def test_ltv_and_arr_use_rounded_inputs(example):
    snapshot = revenue.business_metrics(example.value, example.customers)
    assert_same_rows(snapshot, [(CUTOFF, 5, 760.0, 152.07, 0.25, 4.0, 608.28, 9120.0)])


def test_metrics_are_null_without_active_customers_or_churn(example):
    retained_df = example.customers.filter("NOT is_churn")
    snapshot = revenue.business_metrics(example.value, retained_df, [HISTORY_START])
    assert_same_rows(snapshot, [(HISTORY_START, 0, None, None, 0.0, None, None, None)])


def test_monthly_mrr_counts_renewal_twice_but_customer_once(example):
    assert_same_rows(
        revenue.mrr_monthly(example.value),
        [
            (date(2017, 1, 1), 3, 381.0, 127.11, None, None),
            (date(2017, 2, 1), 6, 1256.0, 209.39, 875.0, 229.66),
            (date(2017, 3, 1), 5, 909.0, 181.87, -347.0, -27.63),
        ],
    )


def test_mrr_growth_skips_missing_months_and_has_null_percentage_after_zero(spark):
    value_df = value_of(
        spark,
        make_raw_transaction("A", 20160101, 20160201, paid=0),
        make_raw_transaction("A", 20160301, 20160401),
        make_raw_transaction("A", 20160401, 20160501, paid=None),
    )
    assert_same_rows(
        revenue.mrr_monthly(value_df),
        [
            (date(2016, 1, 1), 1, 0.0, 0.0, None, None),
            (date(2016, 3, 1), 1, 149.0, 149.0, 149.0, None),
            (date(2016, 4, 1), 1, None, None, None, None),
        ],
    )


def test_superseded_same_day_events_cover_one_day(spark):
    same_day_rows = [
        make_raw_transaction("A", 20170110, 20170210, paid=paid) for paid in range(40)
    ]
    value_df = value_of(
        spark, *same_day_rows, make_raw_transaction("A", 20170205, 20170101, paid=99)
    )
    expected = [("A", paid, date(2017, 1, 10), date(2017, 1, 11)) for paid in range(39)]
    expected += [("A", 39, date(2017, 1, 10), date(2017, 2, 5))]
    expected += [("A", 99, date(2017, 2, 5), date(2017, 2, 6))]
    for num_partitions in (1, 7):
        coverage = subscriptions.compute_subscription_coverage(
            value_df.repartition(num_partitions)
        )
        assert sorted(map(tuple, coverage.collect())) == expected


def test_daily_mrr_falls_back_to_older_plan_when_newer_plans_expire(spark):
    value_df = value_of(
        spark,
        make_raw_transaction("A", 20160129, 20160206, paid=10),
        make_raw_transaction("A", 20160130, 20160204, paid=20),
        make_raw_transaction("A", 20160131, 20160202, paid=30),
    )
    daily_mrr = revenue.compute_daily_mrr(
        value_df, date(2016, 1, 28), date(2016, 2, 6)
    ).orderBy("as_of_date")
    assert [row.mrr for row in daily_mrr.collect()] == [
        None,
        10,
        20,
        30,
        30,
        20,
        20,
        10,
        10,
        None,
    ]


def test_daily_mrr_snapshots_and_movements_reconcile_at_month_end(messy):
    month_end_dates = month_ends(HISTORY_START, HISTORY_END)
    daily_mrr = revenue.compute_daily_mrr(messy.value).filter(
        "as_of_date = last_day(as_of_date)"
    )
    snapshots = revenue.business_metrics(messy.value, messy.customers, month_end_dates)
    assert_same_rows(snapshots.select(*daily_mrr.columns), daily_mrr)

    mrr_by_date = collect_as_dict(daily_mrr, "as_of_date", "mrr")
    for row in movements.compute_mrr_movements(messy.value).collect():
        gained_mrr = row.new_mrr + row.reactivation_mrr + row.expansion_mrr
        lost_mrr = row.contraction_mrr + row.churned_mrr
        assert row.opening_mrr + gained_mrr - lost_mrr == row.closing_mrr
        assert float(row.closing_mrr) == pytest.approx(
            mrr_by_date[row.month_end], abs=0.5
        )


def test_projection_preserves_total_customer_count(messy):
    transitions = movements.count_state_transitions(messy.value, HISTORY_START, CUTOFF)
    totals_df = (
        movements.project_subscriber_base(transitions)
        .groupBy("months_ahead")
        .sum("expected_customers")
    )
    totals = [total for _, total in totals_df.collect()]
    assert totals[0] > 0 and totals == pytest.approx([totals[0]] * 25)


def test_acquisition_cost_defaults_to_null_and_must_be_positive(spark):
    metrics = make_df(spark, "ltv double", [(1412.5,)])
    assert get_single_row(revenue.with_acquisition_cost(metrics))[1:] == (
        "NTD",
        None,
        None,
    )
    assert get_single_row(revenue.with_acquisition_cost(metrics, 100))[1:] == (
        "NTD",
        100.0,
        14.12,
    )
    for cost in (0, -1, float("nan")):
        with pytest.raises(ValueError, match="above 0"):
            revenue.with_acquisition_cost(metrics, cost)
