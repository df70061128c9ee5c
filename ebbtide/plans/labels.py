"""Queries for the source churn labels and the labels derived from billing history."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ebbtide import defaults
from ebbtide.operators import cleaning, labels
from ebbtide.plans.lineage import Lineage


def label_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and churn rate of each label file."""
    return labels.compute_label_rate_by_source(Lineage(spark, data_dir).raw_train)


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts present in both label files and those with conflicting labels."""
    return labels.count_label_conflicts(Lineage(spark, data_dir).raw_train)


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labeled accounts with no billing history or no profile."""
    data = Lineage(spark, data_dir)
    return labels.compute_label_coverage(
        data.raw_train, data.raw_transactions, data.raw_members
    )


def expiry_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labeled customers' membership expiries per month, to help choose the cutoff."""
    data = Lineage(spark, data_dir)
    return labels.build_expiry_histogram(data.transactions, data.labels)


def renewal_gap_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the customers due each month by whether they renewed within the grace period."""
    return labels.derive_renewal_gap_labels(Lineage(spark, data_dir).events)


def monthly_renewal_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn among the memberships due for renewal each month, by payment type."""
    return labels.compute_monthly_renewal_churn(renewal_gap_labels(spark, data_dir))


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the earlier label file against billing history, which covers its full grace period."""
    data = Lineage(spark, data_dir)
    label_month = defaults.PREVIOUS_CUTOFF + timedelta(days=1)
    source_labels = cleaning.get_churn_labels(
        data.raw_train, defaults.PREVIOUS_LABEL_FILE
    )
    return labels.audit_labels(
        source_labels,
        labels.derive_renewal_gap_labels(data.events, label_month, label_month),
    )
