"""Cohort analysis of customers by first billing month or sign-up period."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide import defaults
from ebbtide.functions.dates import month_index, month_start
from ebbtide.functions.rounding import rounded_percent
from ebbtide.operators.cleaning import parse_transactions
from ebbtide.operators.subscriptions import (
    billing_day_window,
    coverage_bounds,
    is_valid_event,
    month_index_bounds,
)


def _min_days_in_month(first_month: Column, last_month: Column) -> Column:
    """Return the length of the shortest month in the index range ``(first_month, last_month]``."""

    def days_in_month(month: Column) -> Column:
        return F.day(F.last_day(month_start(month)))

    # One of any two successive Februaries has 28 days; one of any three other months in a row has 30.
    next_february = first_month + 1 + F.pmod(-first_month, F.lit(12))
    return (
        F.when(next_february + 12 <= last_month, 28)
        .when(next_february <= last_month, days_in_month(next_february))
        .when(first_month + 3 <= last_month, 30)
        .when(
            first_month < last_month,
            F.least(days_in_month(first_month + 1), days_in_month(last_month)),
        )
    )


def with_step_months(intervals: DataFrame) -> DataFrame:
    """Add the ``month_index`` of each interval's ``first_step`` and ``last_step``.

    Steps start at ``start_d`` and advance one month at a time, up to but excluding ``end_d``.
    A day clamped to the end of a short month stays clamped: January 31, February 28, March 28.
    """
    first_month, last_month = month_index_bounds()
    step_day = F.least(
        F.day("start_d"), _min_days_in_month(F.col("first_step"), F.col("last_month"))
    )
    ends_before_step = F.day(F.date_sub("end_d", 1)) < step_day
    return (
        intervals.withColumns({"first_step": first_month, "last_month": last_month})
        .withColumn("last_step", F.col("last_month") - ends_before_step.cast("int"))
        .drop("last_month")
    )


def get_active_months(
    transactions: DataFrame, max_offset: int = defaults.MAX_COHORT_OFFSET
) -> DataFrame:
    """Return one row per customer and active ``month_offset`` from their cohort month.

    A customer is active in the months that contain a monthly step of a coverage interval, so
    January 20 to February 19 counts as January only. The earliest dated event sets the cohort,
    even if it is invalid. Duplicate events do not affect the result.
    """
    valid_expiry = F.when(is_valid_event(), F.col("membership_expire_date"))
    intervals = (
        transactions.filter("transaction_date IS NOT NULL")
        .groupBy("msno", "transaction_date")
        .agg(F.max(valid_expiry).alias("membership_expire_date"))
        .withColumn("first_date", F.min("transaction_date").over(billing_day_window()))
        .filter("membership_expire_date IS NOT NULL")
        .withColumn("cohort", month_index("first_date"))
        .select("msno", "cohort", *coverage_bounds(billing_day_window()))
    )
    first_offset = F.col("first_step") - F.col("cohort")
    last_offset = F.least(F.col("last_step") - F.col("cohort"), F.lit(max_offset))
    return (
        with_step_months(intervals)
        .filter(first_offset <= max_offset)
        .withColumn("month_offset", F.explode(F.sequence(first_offset, last_offset)))
        .select("msno", month_start("cohort").alias("cohort_month"), "month_offset")
        .distinct()
    )


def cohort_retention(
    transactions: DataFrame, max_offset: int = defaults.MAX_COHORT_OFFSET
) -> DataFrame:
    """Compute retention as the active customers per cohort and offset, relative to offset 0.

    Customers whose first event is invalid become active later, so retention can exceed 100
    percent. Cohorts with no active customers at offset 0 are excluded.
    """
    return compute_retention_from_counts(
        count_active_customers(transactions, max_offset)
    )


def count_active_customers(
    transactions: DataFrame, max_offset: int = defaults.MAX_COHORT_OFFSET
) -> DataFrame:
    """Count the ``active_customers`` per cohort and offset."""
    by_offset = get_active_months(transactions, max_offset).groupBy(
        "cohort_month", "month_offset"
    )
    return by_offset.agg(F.count("*").alias("active_customers"))


def compute_retention_from_counts(active_counts: DataFrame) -> DataFrame:
    """Compute retention from unioned ``count_active_customers`` results of disjoint customer sets."""
    initial_count = F.when(F.col("month_offset") == 0, F.col("active_customers"))
    return (
        active_counts.groupBy("cohort_month", "month_offset")
        .agg(F.sum("active_customers").alias("active_customers"))
        .withColumn(
            "cohort_size", F.max(initial_count).over(Window.partitionBy("cohort_month"))
        )
        .filter("cohort_size IS NOT NULL")
        .withColumn(
            "retention_pct",
            rounded_percent(F.col("active_customers"), F.col("cohort_size"), 1),
        )
    )


def pivot_retention(
    retention: DataFrame, max_offset: int = defaults.MAX_COHORT_OFFSET
) -> DataFrame:
    """Pivot retention for a heat map: one row per cohort and one column per offset, from ``m0``."""
    return (
        retention.withColumn("cell", F.concat(F.lit("m"), "month_offset"))
        .groupBy("cohort_month", "cohort_size")
        .pivot("cell", [f"m{offset}" for offset in range(max_offset + 1)])
        .max("retention_pct")
    )


def compute_realized_value(
    transactions: DataFrame,
    last_month: date = defaults.HISTORY_END,
    max_offset: int = defaults.MAX_COHORT_OFFSET,
) -> DataFrame:
    """Compute each cohort's cumulative payments per customer, by month through ``last_month``."""
    cohort = F.min("month_index").over(Window.partitionBy("msno"))
    monthly_totals = (
        transactions.filter(F.col("transaction_date") <= F.last_day(F.lit(last_month)))
        .groupBy("msno", month_index("transaction_date").alias("month_index"))
        .agg(
            F.sum("actual_amount_paid").alias("paid"),
            (F.max("actual_amount_paid") > 0).alias("paying"),
        )
        .withColumn("cohort", cohort)
        .withColumn("month_offset", F.col("month_index") - F.col("cohort"))
        .filter(F.col("month_offset") <= max_offset)
        .groupBy("cohort", "month_offset")
        .agg(
            F.expr(
                "struct(count(*) billed, count_if(paying) paying, sum(paid) paid) AS figures"
            )
        )
    )
    last_offset = F.least(month_index(last_month) - F.col("cohort"), F.lit(max_offset))
    cumulative_window = Window.partitionBy("cohort").orderBy("month_offset")
    return (
        monthly_totals.groupBy("cohort")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(month_offset, figures))) AS by_offset"
            )
        )
        .withColumn("month_offset", F.explode(F.sequence(F.lit(0), last_offset)))
        .select(
            "cohort",
            month_start("cohort").alias("cohort_month"),
            "month_offset",
            F.expr("by_offset[0].billed AS cohort_customers"),
            F.expr("coalesce(by_offset[month_offset].paying, 0) AS paying_customers"),
            F.expr("coalesce(by_offset[month_offset].paid, 0) AS amount_paid"),
        )
        .withColumn("cumulative_paid", F.sum("amount_paid").over(cumulative_window))
        .withColumn(
            "value_per_customer", F.col("cumulative_paid") / F.col("cohort_customers")
        )
        .drop("cohort")
    )


def compute_member_conversion(
    profiles: DataFrame, raw_transactions: DataFrame
) -> DataFrame:
    """Compute the conversion rate and days to first transaction per sign-up year and channel.

    A rejected billing row still counts as a conversion, but its date is ignored as unreliable.
    """
    first_transactions = (
        parse_transactions(raw_transactions)
        .groupBy("msno")
        .agg(
            F.expr(
                "min(event.transaction_date) FILTER (WHERE bad_column IS NULL) AS first_date"
            )
        )
        .withColumn("billed", F.lit(True))
    )
    return (
        profiles.join(first_transactions, "msno", "left")
        .groupBy(
            F.year("registration_date").alias("registration_year"), "registered_via"
        )
        .agg(
            F.count("*").alias("members"),
            F.count("billed").alias("customers"),
            (F.count("billed") / F.count("*")).alias("conversion_rate"),
            F.avg(F.datediff("first_date", "registration_date")).alias(
                "avg_days_to_first_tx"
            ),
        )
    )
