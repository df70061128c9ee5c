"""Queries for the cleaned tables, quarantined rows and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from ebbtide.defaults import SOURCE_FILES
from ebbtide.jobs import cleaning as job
from ebbtide.operators import cleaning, validation
from ebbtide.plans.lineage import Lineage


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customers table: billed accounts with their profile and churn label."""
    return job.build_customers(Lineage(spark, data_dir).warehouse(*SOURCE_FILES))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated, typed transactions with their validity flags."""
    warehouse = Lineage(spark, data_dir).warehouse("raw_transactions")
    return cleaning.select_published_transactions(job.build_transactions(warehouse))


def clean_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both cleaned tables and return the results of their six blocking quality checks."""
    return job.rebuild_and_validate(Lineage(spark, data_dir).warehouse(*SOURCE_FILES))


def export_customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the customers table as plain Parquet and read the export back."""
    data = Lineage(spark, data_dir)
    warehouse = data.warehouse(customers=data.customers)
    return job.export_customer_snapshot(warehouse, warehouse.path("snapshot"))


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw transactions that fail type casting, each with its first invalid column."""
    return cleaning.rejected_transactions(Lineage(spark, data_dir).raw_transactions)


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, duplicate, clean and flagged staged rows, and the labeled customers."""
    data = Lineage(spark, data_dir)
    counts = validation.compute_row_counts(data.raw_transactions, data.customer_labels)
    return validation.build_cleaning_summary(counts)
