"""Reconcile the monthly mart's MRR with the month-end snapshot MRR."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide import defaults
from ebbtide.functions.dates import month_ends, month_index, month_start
from ebbtide.operators import subscriptions
from ebbtide.operators.accounts import per_account
from ebbtide.operators.frames import create_values_df, union_by_name, sum_or_zero


def reconcile_mrr(
    value_df: DataFrame,
    first_month: date = defaults.HISTORY_START,
    last_month: date = defaults.HISTORY_END,
) -> DataFrame:
    """Reconcile monthly MRR exactly: mart - repeated - lapsed + uncovered + revalued = snapshot.

    ``repeated`` covers all but a customer's last interval in the month, and ``lapsed`` the last
    interval of customers inactive at month end. ``uncovered`` covers active customers without an
    interval, and ``revalued`` is the difference when the active plan is not the last interval's.
    Null values count as 0. ``value_df`` is read more than once, so store or checkpoint it first.
    """
    customer_months = per_account(
        value_df, lambda df: _aggregate_customer_months(df, first_month, last_month)
    )
    month_spine = create_values_df(
        value_df.sparkSession, "day", month_ends(first_month, last_month)
    ).select(month_index("day").alias("month_index"))
    mart_mrr, last_interval_mrr, snapshot_mrr = map(
        F.col, ("covered", "last", "in_force")
    )
    amounts: dict[str, Column] = {
        "mart": mart_mrr,
        "repeated": mart_mrr - last_interval_mrr,
        "lapsed": F.when(snapshot_mrr.isNull(), last_interval_mrr),
        "uncovered": F.when(last_interval_mrr.isNull(), snapshot_mrr),
        "revalued": snapshot_mrr - last_interval_mrr,
        "snapshot": snapshot_mrr,
    }
    components_to_count = ("mart", "lapsed", "uncovered", "snapshot")
    return (
        union_by_name([customer_months, month_spine])
        .groupBy(month_start("month_index").alias("month"))
        .agg(
            *[
                sum_or_zero(amount).cast("decimal(28,4)").alias(f"{name}_mrr")
                for name, amount in amounts.items()
            ],
            *[
                F.count(amounts[name]).alias(f"{name}_customers")
                for name in components_to_count
            ],
        )
    )


def _aggregate_customer_months(
    value_df: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute the mart, last-interval and snapshot MRR per customer and month."""
    snapshots = subscriptions.get_active_at_month_ends(
        value_df, first_month, last_month
    ).select(
        "msno", "month_index", F.coalesce("monthly_value", F.lit(0)).alias("in_force")
    )
    return (
        union_by_name(
            [_build_monthly_intervals(value_df, first_month, last_month), snapshots]
        )
        .groupBy("msno", "month_index")
        .agg(
            F.sum("covered").alias("covered"),
            F.max_by("greatest", "start_d").alias("last"),
            F.max("in_force").alias("in_force"),
        )
    )


def _build_monthly_intervals(
    value_df: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute total (``covered``) and last-interval (``greatest``) MRR per billing day and month.

    Only a day's latest event can extend past that day. If it does, ``greatest`` is its value;
    otherwise it is the day's maximum value.
    """
    latest_event = F.max(F.struct("membership_expire_date", "monthly_value"))
    value_or_zero = F.coalesce("monthly_value", F.lit(0))
    billing_days = (
        value_df.filter("transaction_date IS NOT NULL")
        .groupBy("msno", "transaction_date")
        .agg(
            F.max("membership_expire_date").alias("membership_expire_date"),
            F.coalesce(latest_event["monthly_value"], F.lit(0)).alias("latest"),
            F.max(value_or_zero).alias("dearest"),
            F.sum(value_or_zero).alias("whole_day"),
        )
        .select("*", *subscriptions.coverage_bounds(subscriptions.billing_day_window()))
    )
    is_start_month = F.col("month_index") == month_index("start_d")
    return subscriptions.explode_interval_months(
        billing_days, first_month, last_month
    ).select(
        "msno",
        "month_index",
        "start_d",
        F.when(is_start_month, F.col("whole_day"))
        .otherwise(F.col("latest"))
        .alias("covered"),
        F.expr("if(datediff(end_d, start_d) > 1, latest, dearest) AS greatest"),
    )
