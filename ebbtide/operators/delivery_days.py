"""Ingestion counts and point-in-time revenue for each delivery date.

Multiple days are processed in one batch: each new event, account and profile is tagged with its
first delivery date, and a day's metrics include only data delivered on or before that day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide import defaults
from ebbtide.functions.dates import explode_dates
from ebbtide.functions.parsing import format_compact_date, parse_compact_date
from ebbtide.operators import cleaning, merging, revenue, subscriptions
from ebbtide.operators.accounts import ROWS_PER_TASK, per_account
from ebbtide.operators.frames import union_by_name, sum_or_zero
from ebbtide.schemas import SOURCE_FILE
from ebbtide.session import checkpoint

DELIVERY_DATE_COLUMN = "delivery_date"
COUNT_COLUMNS = (
    "accepted_files",
    "refused_files",
    "rejected_rows",
    "new_rows",
    "resent_rows",
    "changed_profiles",
    "customers",
)

# A task explodes each plan into one row per active day, usually a month's worth.
_PLANS_PER_TASK = ROWS_PER_TASK // defaults.DAYS_PER_MONTH


def _extract_date_sql(file_name_column: str) -> str:
    return f"regexp_extract({file_name_column}, '^[^_]*_([^_]*)_', 1)"


def parse_delivery_date(file_name_column: str = SOURCE_FILE) -> Column:
    """Parse the date between the first two underscores of a file name. Invalid dates become null."""
    return parse_compact_date(_extract_date_sql(file_name_column))


def is_delivered_on(
    days: Sequence[date], file_name_column: str = SOURCE_FILE
) -> Column:
    """Check whether the delivery date is in ``days``, without parsing it for every row."""
    return F.expr(_extract_date_sql(file_name_column)).isin(
        [format_compact_date(day) for day in days]
    )


def get_file_counts(audit: DataFrame) -> DataFrame:
    """Return accepted and rejected indicators per file, to be summed by delivery date."""
    return audit.withColumn(
        DELIVERY_DATE_COLUMN, parse_delivery_date("file_name")
    ).selectExpr(
        DELIVERY_DATE_COLUMN,
        "int(accepted) AS accepted_files",
        "int(NOT accepted) AS refused_files",
    )


def get_record_counts(records: DataFrame) -> DataFrame:
    """Mark each billing record as rejected or resent; ``get_event_counts`` subtracts new events."""
    is_valid = merging.has_account() & F.col("bad_column").isNull()
    return cleaning.parse_transactions(records).select(
        parse_delivery_date().alias(DELIVERY_DATE_COLUMN),
        (~is_valid).cast("int").alias("rejected_rows"),
        is_valid.cast("int").alias("resent_rows"),
    )


def get_first_deliveries(records: DataFrame) -> DataFrame:
    """Deduplicate billing records into events, keeping each event's earliest delivery date."""
    return (
        cleaning.parse_transactions(records.filter(merging.has_account()))
        .filter("bad_column IS NULL")
        .select("event.*", parse_delivery_date().alias(DELIVERY_DATE_COLUMN))
        .groupBy(*cleaning.EVENT_KEY_COLUMNS)
        .agg(F.min(DELIVERY_DATE_COLUMN).alias(DELIVERY_DATE_COLUMN))
    )


def get_event_counts(new_events: DataFrame) -> DataFrame:
    """Return one row per new event that moves it from the resent count to the new count."""
    return new_events.selectExpr(
        DELIVERY_DATE_COLUMN, "1 AS new_rows", "-1 AS resent_rows"
    )


def get_profile_change_counts(
    existing_profiles: DataFrame, records: DataFrame
) -> DataFrame:
    """Flag profile changes per account and day. The member ``records`` must be materialized."""
    latest_records = merging.get_latest_member_records(
        records.withColumn(DELIVERY_DATE_COLUMN, parse_delivery_date()),
        DELIVERY_DATE_COLUMN,
    )
    versions = union_by_name(
        [
            merging.filter_by_accounts(existing_profiles, records).select(
                "msno", "profile"
            ),
            latest_records.select(
                "msno", DELIVERY_DATE_COLUMN, cleaning.parse_profile().alias("profile")
            ),
        ]
    )
    previous_profile = F.lag("profile").over(
        Window.partitionBy("msno").orderBy(DELIVERY_DATE_COLUMN)
    )
    is_changed = ~F.col("profile").eqNullSafe(previous_profile)
    return versions.select(
        DELIVERY_DATE_COLUMN, is_changed.cast("int").alias("changed_profiles")
    ).dropna()


def get_customer_counts(
    existing_customers: DataFrame, new_customers: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Count total, labeled and churned customers per day; new ones count from their delivery date."""
    return (
        union_by_name(
            [
                existing_customers.select("is_churn"),
                new_customers.select(
                    "is_churn", F.col(DELIVERY_DATE_COLUMN).alias("since")
                ),
            ]
        )
        .groupBy("since")
        .agg(
            F.count("*").alias("customers"),
            F.count("is_churn").alias("labeled"),
            F.count_if("is_churn").alias("churned"),
        )
        .withColumn(DELIVERY_DATE_COLUMN, explode_dates(days))
        .filter(f"since IS NULL OR since <= {DELIVERY_DATE_COLUMN}")
    )


def compute_revenue_totals(
    existing_events: DataFrame, new_events: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Compute each day's active subscription totals from events stored or delivered by that day."""
    plan_values = subscriptions.subscription_value(
        union_by_name([existing_events, cleaning.flag_transactions(new_events)]),
        keep=[DELIVERY_DATE_COLUMN],
    )
    # Partitioning by account takes several passes, so filter out expired plans first.
    overlapping_plans = checkpoint(
        subscriptions.filter_overlapping_plans(plan_values, days)
    )
    # Shuffle each plan once, before exploding it into one row per active day.
    active_plans = per_account(
        overlapping_plans,
        lambda df: subscriptions.get_active_on_dates(
            df, days, known_from=F.col(DELIVERY_DATE_COLUMN)
        ),
        _PLANS_PER_TASK,
    )
    return revenue.aggregate_customer_totals(
        active_plans.withColumn(DELIVERY_DATE_COLUMN, F.col("as_of_date")),
        DELIVERY_DATE_COLUMN,
    )


def aggregate_daily_metrics(*partial_metrics: DataFrame) -> DataFrame:
    """Aggregate partial results into one row per day of ``COUNT_COLUMNS`` and business metrics."""
    sum_columns = (*COUNT_COLUMNS, "active_customers", "known_values")
    by_day = union_by_name(partial_metrics).groupBy(DELIVERY_DATE_COLUMN)
    totals = by_day.agg(
        *[sum_or_zero(name).alias(name) for name in sum_columns],
        F.sum("total_value").alias("total_value"),
        F.try_divide(F.sum("churned"), F.sum("labeled")).alias("monthly_churn_rate"),
    )
    return revenue.with_unit_economics(totals).select(
        DELIVERY_DATE_COLUMN, *COUNT_COLUMNS, *revenue.METRIC_COLUMNS
    )
