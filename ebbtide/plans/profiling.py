"""Profiling and data quality queries for the staged data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.defaults import SOURCE_FILES
from ebbtide.operators import anomalies, profiling, sketches, validation
from ebbtide.operators.frames import union_by_name
from ebbtide.plans.lineage import Lineage
from ebbtide.schemas import TRANSACTION_FIELDS


def key_uniqueness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the account ID is unique within each staging table and each source file."""
    return validation.profile_key_uniqueness(
        Lineage(spark, data_dir).inputs(*SOURCE_FILES)
    )


def orphan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts referenced by one table but missing from another that should contain them."""
    tables = Lineage(spark, data_dir).inputs(*SOURCE_FILES, "prior_scores")
    return validation.find_orphan_accounts(tables)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing count, distinct count, minimum and maximum of each staged column."""
    return union_by_name(
        profiling.profile_columns(table).select(F.lit(name).alias("table_name"), "*")
        for name, table in Lineage(spark, data_dir).inputs(*SOURCE_FILES).items()
    )


def value_range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values of each numeric column against its expected range."""
    data = Lineage(spark, data_dir)
    member_stats = profiling.profile_ranges(data.raw_members, profiling.MEMBER_RANGES)
    transaction_stats = profiling.profile_ranges(
        data.raw_transactions, profiling.TRANSACTION_RANGES
    )
    return union_by_name([member_stats, transaction_stats])


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each raw value in the categorical columns."""
    data = Lineage(spark, data_dir)
    member_counts = profiling.value_counts(
        data.raw_members, profiling.MEMBER_CATEGORIES
    )
    transaction_counts = profiling.value_counts(
        data.raw_transactions, profiling.TRANSACTION_CATEGORIES
    )
    return union_by_name([member_counts, transaction_counts])


def payment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged payments that are zero, negative or different from the list price."""
    return profiling.profile_payments(Lineage(spark, data_dir).raw_transactions)


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate transactions before and after type casting."""
    return profiling.profile_duplicates(Lineage(spark, data_dir).raw_transactions)


def plan_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean prices and monthly value for each plan length."""
    return profiling.profile_plan_rates(Lineage(spark, data_dir).transactions)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values (accounts, plans, placeholders) that occur in at least 0.1% of transactions."""
    return sketches.find_frequent_values(
        Lineage(spark, data_dir).raw_transactions, TRANSACTION_FIELDS
    )


def billing_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days and date ranges with spikes in flagged, free or cancellation transactions."""
    return anomalies.detect_anomalous_days(Lineage(spark, data_dir).transactions)
