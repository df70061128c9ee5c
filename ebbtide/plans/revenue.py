"""Recurring revenue queries: subscription values, MRR time series and metrics snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.defaults import (
    CUTOFF,
    HISTORY_END,
    HISTORY_START,
    PREVIOUS_CUTOFF,
    SOURCE_FILES,
)
from ebbtide.functions.dates import month_ends
from ebbtide.jobs import metrics, serving
from ebbtide.operators import (
    cleaning,
    movements,
    purchases,
    reconciliation,
    revenue,
    subscriptions,
)
from ebbtide.plans.lineage import Lineage
from ebbtide.schemas import SOURCE_FILE
from ebbtide.session import checkpoint


def subscription_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid transaction with its payment normalized to 30 days."""
    return Lineage(spark, data_dir).value


def active_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's active subscription as of the cutoff."""
    return Lineage(spark, data_dir).active


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the date range each transaction covers until it expires or is superseded."""
    return subscriptions.compute_subscription_coverage(Lineage(spark, data_dir).value)


def mrr_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customers, MRR, ARPU and growth from all intervals that overlap each month."""
    return revenue.mrr_monthly(Lineage(spark, data_dir).value)


def daily_mrr_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily customers, MRR and ARPU over the full history, counting each customer once."""
    return revenue.compute_daily_mrr(Lineage(spark, data_dir).event_value)


def mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly MRR change into new, reactivation, expansion, contraction and churn."""
    return movements.compute_mrr_movements(Lineage(spark, data_dir).event_value)


def mrr_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's MRR between the monthly mart and the month-end snapshot."""
    return reconciliation.reconcile_mrr(checkpoint(Lineage(spark, data_dir).value))


def revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross and net revenue retention and the quick ratio for each month."""
    return movements.compute_revenue_retention(mrr_movements(spark, data_dir))


def revenue_recognition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute billed, recognized and deferred revenue for each month."""
    return purchases.compute_revenue_recognition(
        Lineage(spark, data_dir).transactions_by_account
    )


def subscriber_base_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the cutoff's subscribers and MRR two years out using historical transition rates."""
    subscription_values = Lineage(spark, data_dir).event_value
    return movements.project_subscriber_base(
        movements.count_state_transitions(subscription_values, HISTORY_START, CUTOFF)
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per month, quarter, year and overall from stored sketches."""
    data = Lineage(spark, data_dir)
    return metrics.sketch_active_customers(data.warehouse(transactions=data.events))


def business_metrics_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a snapshot of MRR, ARPU, churn, lifetime, LTV and ARR as of the cutoff.

    Also registers the underlying values as the temporary view ``subscription_value``.
    """
    data = Lineage(spark, data_dir)
    data.value.createOrReplaceTempView("subscription_value")
    active_events = data.events_running_on([CUTOFF])
    warehouse = data.warehouse(
        transactions=active_events, customers=data.customer_labels
    )
    return metrics.snapshot_metrics(warehouse).select(
        "as_of_date", *revenue.METRIC_COLUMNS
    )


def latest_metrics_with_cac(
    spark: SparkSession, data_dir: str, assumed_cac: float | None = 500
) -> DataFrame:
    """Return the latest snapshot with its LTV-to-CAC ratio, after backfilling an older snapshot."""
    data = Lineage(spark, data_dir)
    as_of_dates = [CUTOFF, PREVIOUS_CUTOFF]
    active_events = data.events_running_on(as_of_dates)
    warehouse = data.warehouse(
        transactions=active_events, customers=checkpoint(data.customer_labels)
    )
    for as_of_date in as_of_dates:
        metrics.snapshot_metrics(warehouse, [as_of_date])
    return serving.get_latest_metrics(warehouse, assumed_cac)


def metrics_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the metrics history in two runs to simulate transaction files arriving over time.

    Run 1 backfills every month end up to the cutoff from the first file. Run 2 reads all files,
    restates the cutoff and adds the last month end; snapshots for other dates are left unchanged.
    """
    data = Lineage(spark, data_dir)
    all_files_df = data.raw_transactions
    first_file_df = all_files_df.filter(
        F.col(SOURCE_FILE) == SOURCE_FILES["raw_transactions"][0]
    )
    runs = [
        (first_file_df, month_ends(HISTORY_START, CUTOFF)),
        (all_files_df, [CUTOFF, HISTORY_END]),
    ]
    warehouse = data.warehouse()
    for run_no, (raw_df, as_of_dates) in enumerate(runs, 1):
        run_warehouse = warehouse.with_inputs(
            transactions=cleaning.cast_and_flag_transactions(
                cleaning.prefilter_active_on(raw_df, as_of_dates)
            ),
            customers=cleaning.build_customers(raw_df, data.labels),
        )
        metrics.snapshot_metrics(run_warehouse, as_of_dates, run_no=run_no)
    return warehouse.read("business_metrics").drop("computed_at")
