"""Queries for customer retention, conversion and lifetime value."""

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators import activity, cohorts, purchases, segments, spells
from ebbtide.plans.lineage import Lineage


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new customers at offsets of 0 to 18 months."""
    return cohorts.cohort_retention(Lineage(spark, data_dir).events)


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot cohort retention for a heat map, with one column per month since the first bill."""
    return cohorts.pivot_retention(cohort_retention(spark, data_dir))


def cohort_realized_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's cumulative revenue per customer, for comparison with estimated LTV."""
    return cohorts.compute_realized_value(Lineage(spark, data_dir).transactions)


def member_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of members who were ever billed, by registration year and channel."""
    data = Lineage(spark, data_dir)
    return cohorts.compute_member_conversion(data.profiles, data.raw_transactions)


def subscription_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's continuous membership periods (spells)."""
    return spells.build_subscription_spells(Lineage(spark, data_dir).value)


def membership_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves for first-time and returning memberships."""
    return spells.compute_survival_curve(
        spells.build_subscription_spells(Lineage(spark, data_dir).event_value)
    )


def cancellation_winback_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly rate of cancellations followed by a purchase within the grace period."""
    return activity.compute_winback_rates(Lineage(spark, data_dir).events)


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed churn by city, channel, gender, auto-renew usage and plan length."""
    return segments.churn_by_segment(Lineage(spark, data_dir).features)


def segment_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the business metrics and revenue at risk for each customer segment."""
    data = Lineage(spark, data_dir)
    return segments.compute_segment_economics(data.features, data.active, data.scores)


def trial_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute paid conversion and time to convert for customers who started on a free plan."""
    return purchases.compute_trial_conversion(Lineage(spark, data_dir).events)


def plan_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between plan lengths and report the resulting change in monthly value."""
    return purchases.count_plan_switches(Lineage(spark, data_dir).events)
