"""Queries that run a streaming job over all available input and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ebbtide.jobs import derived
from ebbtide.jobs.deliveries import delivery_status
from ebbtide.operators.cleaning import select_published_transactions
from ebbtide.operators.revenue import select_published_months
from ebbtide.plans.lineage import Lineage
from ebbtide.sources.staged import stream_staged
from ebbtide.streaming import billing
from ebbtide.streaming.deliveries import start_deliveries_stream
from ebbtide.warehouse import Warehouse


def _run_transaction_stream(
    spark: SparkSession, data_dir: str, *post_batch_jobs: Callable[[Warehouse], object]
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    stream_df = billing.read_billing_stream(spark, data_dir)
    billing.start_transactions_stream(
        stream_df, warehouse, post_batch_jobs
    ).awaitTermination()
    return warehouse


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries and return each file's status with loaded and quarantined counts."""
    warehouse = Warehouse.scratch(spark)
    start_deliveries_stream(
        stream_staged(spark, data_dir, "feed_lines"), warehouse
    ).awaitTermination()
    columns = ("file_name", "feed_kind", "accepted", "loaded_rows", "quarantined_lines")
    return delivery_status(warehouse).select(*columns)


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and deduplicate transactions in micro-batches and return the cleaned table."""
    return select_published_transactions(
        _run_transaction_stream(spark, data_dir).read("transactions")
    )


def stream_daily_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily billing totals, restated after each micro-batch with late-arriving rows."""
    return _run_transaction_stream(spark, data_dir, derived.update_daily_billing).read(
        "daily_billing"
    )


def stream_mrr_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly MRR mart, restated after each micro-batch."""
    warehouse = _run_transaction_stream(spark, data_dir, derived.update_mrr_monthly)
    return select_published_months(warehouse.read("mrr_monthly"))


def stream_subscription_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest transaction and lapse status, handling out-of-order events."""
    warehouse = Warehouse.scratch(spark)
    stream_df = billing.read_billing_stream(spark, data_dir)
    billing.start_subscription_state_stream(stream_df, warehouse).awaitTermination()
    return warehouse.read("subscription_state")


def stream_cancellation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per cancellation, with the customer's churn risk and win-back date."""
    warehouse = Warehouse.scratch(spark)
    stream_df = billing.read_billing_stream(spark, data_dir)
    scores = Lineage(spark, data_dir).scores
    billing.start_cancellations_stream(stream_df, scores, warehouse).awaitTermination()
    return warehouse.read("cancellation_alerts")
