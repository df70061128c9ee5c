"""Purchase metrics: trial conversion, plan switches and revenue recognition."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide import defaults
from ebbtide.functions.dates import explode_months, month_index, month_start
from ebbtide.operators.subscriptions import (
    billing_day_window,
    is_purchase,
    monthly_value,
)


def _filter_dated_purchases(transactions: DataFrame) -> DataFrame:
    return transactions.filter(is_purchase() & F.col("transaction_date").isNotNull())


def _filter_dated_bills(transactions: DataFrame) -> DataFrame:
    """Return dated transactions, excluding cancellations, which only repeat a payment.

    Flagged rows are kept because a flag does not imply a refund.
    """
    return transactions.filter("is_cancel IS NOT TRUE AND transaction_date IS NOT NULL")


def compute_trial_conversion(transactions: DataFrame) -> DataFrame:
    """Compute trial-to-paid conversion by trial month.

    A trial is a free plan with a valid length, regardless of expiry, before the customer's first
    payment. Any payment counts, flagged or not. Recent cohorts have had less time to convert.
    Duplicate events do not affect the result.
    """
    is_free_plan = "actual_amount_paid = 0 AND plan_days_valid"
    return (
        _filter_dated_bills(transactions)
        .groupBy("msno")
        .agg(
            F.expr(
                f"min(transaction_date) FILTER (WHERE {is_free_plan}) AS first_free"
            ),
            F.expr(
                "min(transaction_date) FILTER (WHERE actual_amount_paid > 0) AS first_paid"
            ),
        )
        .filter(
            "first_free IS NOT NULL AND (first_paid IS NULL OR first_paid > first_free)"
        )
        .groupBy(F.trunc("first_free", "month").alias("trial_month"))
        .agg(
            F.count("*").alias("trials"),
            F.count("first_paid").alias("converted"),
            (F.count("first_paid") / F.count("*")).alias("conversion_rate"),
            F.avg(F.datediff("first_paid", "first_free")).alias("avg_days_to_convert"),
        )
    )


def count_plan_switches(transactions: DataFrame) -> DataFrame:
    """Count transitions between plan lengths and compute the mean change in monthly value.

    Only the purchase with the latest expiry is kept per customer and day. ``share`` is relative to
    all transitions from ``from_plan_days``, including those to the same length. Duplicate events
    do not affect the result.
    """
    plan = F.struct("membership_expire_date", monthly_value(), "payment_plan_days")
    from_plan_total = F.sum("purchases").over(Window.partitionBy("from_plan_days"))
    value_change = F.col("plan.monthly_value") - F.col("previous.monthly_value")
    return (
        _filter_dated_purchases(transactions)
        .groupBy("msno", "transaction_date")
        .agg(F.max(plan).alias("plan"))
        .withColumn("previous", F.lag("plan").over(billing_day_window()))
        .filter("previous IS NOT NULL")
        .groupBy(
            F.col("previous.payment_plan_days").alias("from_plan_days"),
            F.col("plan.payment_plan_days").alias("to_plan_days"),
        )
        .agg(
            F.count("*").alias("purchases"),
            F.avg(value_change.cast("double")).alias("avg_value_change"),
        )
        .withColumn("share", F.col("purchases") / from_plan_total)
    )


def compute_revenue_recognition(
    transactions: DataFrame,
    first_month: date = defaults.HISTORY_START,
    last_month: date = defaults.HISTORY_END,
) -> DataFrame:
    """Recognize each payment straight-line over its plan's days, starting on the billing date.

    For each month with an active plan, ``billed`` is the cash received, ``recognized`` the revenue
    earned, and ``deferred`` the unearned balance at month end. Unlike MRR, these reconcile to cash.
    A payment without a valid plan length is recognized on its billing date. Expiry is ignored.
    """
    start = F.col("transaction_date")
    days = F.col("payment_plan_days")
    paid = F.col("paid")
    month = F.col("month")

    def recognized_before(day: Column) -> Column:
        return paid * (
            F.least(F.greatest(F.datediff(day, start), F.lit(0)), days) / days
        )

    recognized_by_month_end = recognized_before(F.add_months(month, 1))
    last_day = F.date_add(start, days - 1)
    months = explode_months(
        month_index(start), month_index(last_day), (first_month, last_month)
    )
    return (
        _filter_dated_bills(transactions.filter("actual_amount_paid IS NOT NULL"))
        .withColumn("payment_plan_days", F.greatest(days, F.lit(1)))
        .groupBy(start, days)
        .agg(F.sum("actual_amount_paid").alias("paid"))
        .select("*", months)
        .withColumn("month", month_start("month_index"))
        .groupBy(month)
        .agg(
            F.sum(F.when(start >= month, paid).otherwise(0)).alias("billed"),
            F.sum(recognized_by_month_end - recognized_before(month)).alias(
                "recognized"
            ),
            F.sum(paid - recognized_by_month_end).alias("deferred"),
        )
    )
