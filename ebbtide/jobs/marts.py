"""Build the seven reporting marts, export them for the dashboard, and read the exports back."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbtide import defaults
from ebbtide.jobs.derived import rebuild_history_marts
from ebbtide.operators import risk, segments
from ebbtide.operators.frames import union_by_name, sum_or_zero
from ebbtide.operators.subscriptions import get_active_subscriptions
from ebbtide.schemas import MART_SCHEMAS
from ebbtide.session import run_concurrently
from ebbtide.sources import exports
from ebbtide.warehouse import Warehouse

# Ascending sort keys for each export. The high-risk list is sorted by risk ranking instead.
_EXPORT_SORT_COLUMNS = {
    "metrics": ("as_of_date",),
    "mrr_monthly": ("month",),
    "cohort_retention": ("cohort_month", "month_offset"),
    "churn_by_segment": ("segment_type", "segment"),
    "risk_distribution": ("band",),
    "revenue_at_risk": ("band",),
}

# Column summed for each export's control total, which consumers use to verify completeness.
_CONTROL_TOTAL_COLUMNS = {
    "metrics": "mrr",
    "mrr_monthly": "mrr",
    "cohort_retention": "active_customers",
    "churn_by_segment": "churned",
    "risk_distribution": "customers",
    "revenue_at_risk": "expected_monthly_revenue_at_risk",
    "high_risk_customers": "risk_score",
}


def _get_export_sort_order(mart_name: str) -> list[Column]:
    if mart_name in _EXPORT_SORT_COLUMNS:
        return [F.asc_nulls_last(column) for column in _EXPORT_SORT_COLUMNS[mart_name]]
    return risk.risk_sort_order()


def build_and_export(
    warehouse: Warehouse,
    export_dir: str,
    cutoff: date = defaults.CUTOFF,
    first_month: date = defaults.HISTORY_START,
    last_month: date = defaults.HISTORY_END,
) -> None:
    """Rebuild the marts from the clean, feature, score and metrics tables and export each to CSV.

    The two marts that require the full billing history are also persisted as tables.
    """
    features_df = warehouse.read("customer_features")
    scores_df = risk.assign_score_bands(warehouse.read("customer_risk_scores"))
    active_df = get_active_subscriptions(warehouse.read("subscription_value"), cutoff)
    metrics_df = warehouse.read("business_metrics")

    def export_mart(name: str, build_mart: Callable[[], DataFrame]) -> None:
        mart_df = build_mart().select(*StructType.fromDDL(MART_SCHEMAS[name]).names)
        exports.write_mart(mart_df, export_dir, name, _get_export_sort_order(name))

    def export_history_marts() -> None:
        rebuild_history_marts(warehouse, first_month, last_month)
        for name in ("mrr_monthly", "cohort_retention"):
            export_mart(name, partial(warehouse.read, name))

    builders = {
        "metrics": lambda: metrics_df,
        "churn_by_segment": lambda: segments.churn_by_segment(features_df),
        "risk_distribution": lambda: risk.compute_risk_distribution(scores_df),
        "revenue_at_risk": lambda: risk.compute_revenue_at_risk(scores_df, active_df),
        "high_risk_customers": lambda: risk.get_top_risk_customers(
            scores_df, features_df
        ),
    }
    export_tasks = [partial(export_mart, *mart) for mart in builders.items()]
    run_concurrently(warehouse.spark, export_history_marts, *export_tasks)


def import_marts(spark: SparkSession, export_dir: str) -> dict[str, DataFrame]:
    """Read all exported marts with their declared schemas, keyed by mart name."""
    readers = [
        partial(exports.read_mart, spark, export_dir, name) for name in MART_SCHEMAS
    ]
    return dict(zip(MART_SCHEMAS, run_concurrently(spark, *readers)))


def build_export_manifest(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read back each exported file and return its header, row count and control total."""

    def build_entry(name: str) -> DataFrame:
        raw_df = exports.read_mart_text(spark, export_dir, name)
        return raw_df.agg(
            F.lit(name).alias("mart_name"),
            F.lit(",".join(raw_df.columns)).alias("header_line"),
            F.count("*").alias("row_count"),
            sum_or_zero(F.col(_CONTROL_TOTAL_COLUMNS[name]).cast("double")).alias(
                "control_total"
            ),
        )

    return union_by_name(
        run_concurrently(spark, *[partial(build_entry, name) for name in MART_SCHEMAS])
    )
