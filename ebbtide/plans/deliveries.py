"""Queries that audit and ingest the files in ``feed_lines`` and refresh downstream tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ebbtide.defaults import SOURCE_FILES
from ebbtide.jobs import cleaning, daily, deliveries, derived
from ebbtide.operators import feeds, revenue
from ebbtide.operators.cleaning import select_published_transactions
from ebbtide.plans.lineage import Lineage
from ebbtide.session import run_concurrently
from ebbtide.warehouse import Warehouse


def _stage_feed(warehouse: Warehouse, data: Lineage, feed_kind: str) -> DataFrame:
    return deliveries.stage_deliveries(warehouse, data.feed_lines, [feed_kind])[
        feed_kind
    ]


def _merge_into_history(
    warehouse: Warehouse, data: Lineage, *pre_merge_jobs: Callable[[Warehouse], object]
) -> None:
    """Write the cleaned transaction history, run ``pre_merge_jobs``, then merge the deliveries."""

    def write_history() -> None:
        for job in (cleaning.build_transactions, *pre_merge_jobs):
            job(warehouse)

    _, staged_records = run_concurrently(
        data.spark, write_history, lambda: _stage_feed(warehouse, data, "transactions")
    )
    deliveries.merge_transactions(warehouse, staged_records)


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delivered file has the expected header and no malformed lines."""
    return feeds.audit_files(Lineage(spark, data_dir).feed_lines).drop("header_line_no")


def stage_feed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage records from valid transaction files as strings, with source file and line number."""
    data = Lineage(spark, data_dir)
    return _stage_feed(data.warehouse(), data, "transactions")


def merge_feed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries into the transactions table and return it with new rows flagged."""
    data = Lineage(spark, data_dir)
    warehouse = data.warehouse("raw_transactions")
    _merge_into_history(warehouse, data)
    merged = warehouse.table("transactions").read(flag_changes_as="is_new")
    return select_published_transactions(merged, "is_new")


def upsert_member_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the member files and return the stored profiles, each with its change type."""
    data = Lineage(spark, data_dir)
    warehouse = data.warehouse("raw_members")
    return deliveries.upsert_profiles(
        warehouse, _stage_feed(warehouse, data, "members")
    )


def late_data_mrr_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored monthly MRR before and after restating it for late-arriving transactions."""
    data = Lineage(spark, data_dir)
    warehouse = data.warehouse("raw_transactions")
    _merge_into_history(warehouse, data, derived.update_mrr_monthly)
    published_mrr = warehouse.read("mrr_monthly")
    derived.update_mrr_monthly(warehouse)
    return revenue.compare_mrr_versions(published_mrr, warehouse.read("mrr_monthly"))


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table after recomputing only customers with late-arriving transactions."""
    data = Lineage(spark, data_dir)
    warehouse = data.warehouse(*SOURCE_FILES, customers=data.accounts)
    _merge_into_history(warehouse, data, derived.update_features)
    derived.update_features(warehouse)
    return derived.get_features_with_refresh_flag(warehouse)


def daily_delivery_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and return its log of each day's ingested data and as-of revenue."""
    data = Lineage(spark, data_dir)
    warehouse = data.warehouse(*SOURCE_FILES)
    cleaning.build_clean_tables(warehouse)
    return daily.apply_delivery_days(warehouse, data.feed_lines)
