"""Queries for the exported marts and the dashboard datasets derived from them."""

from pyspark.sql import DataFrame, SparkSession

from ebbtide.defaults import CUTOFF, SOURCE_FILES
from ebbtide.jobs import cleaning, derived, marts, metrics
from ebbtide.operators import cohorts, dashboard, revenue, risk, segments
from ebbtide.operators.frames import create_values_df
from ebbtide.plans.lineage import Lineage, CheckpointedLineage
from ebbtide.session import run_concurrently


def _export_marts(spark: SparkSession, data_dir: str) -> str:
    """Build upstream tables, export the marts using the prior scores and return the export path."""
    data = Lineage(spark, data_dir)
    warehouse = data.warehouse(*SOURCE_FILES, customer_risk_scores=data.prior_scores)
    run_concurrently(
        spark,
        lambda: cleaning.build_customers(warehouse),
        lambda: cleaning.build_transactions(warehouse, by_month=False),
    )
    run_concurrently(
        spark,
        lambda: metrics.snapshot_metrics(warehouse),
        lambda: derived.update_features(warehouse),
    )
    export_dir = warehouse.path("export")
    marts.build_and_export(warehouse, export_dir)
    return export_dir


def build_and_export_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the seven marts as CSV and return each file's header, row count and control total."""
    return marts.build_export_manifest(spark, _export_marts(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported marts with their declared schemas and compute the 20 dashboard measures."""
    return dashboard.compute_measures(
        marts.import_marts(spark, _export_marts(spark, data_dir))
    )


def dashboard_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data series for the five dashboard charts."""
    data = CheckpointedLineage(spark, data_dir)
    return dashboard.build_chart_series(
        {
            "mrr_monthly": revenue.mrr_monthly(data.value),
            "churn_by_segment": segments.churn_by_segment(data.features),
            "risk_distribution": risk.compute_risk_distribution(data.scores),
            "revenue_at_risk": risk.compute_revenue_at_risk(data.scores, data.active),
        }
    )


def reporting_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily date dimension covering the full calendar years of each dated mart."""
    data = CheckpointedLineage(spark, data_dir)
    return dashboard.build_reporting_calendar(
        {
            "metrics": create_values_df(spark, "as_of_date", [CUTOFF]),
            "mrr_monthly": revenue.mrr_monthly(data.value),
            "cohort_retention": cohorts.cohort_retention(data.transactions),
        }
    )


def mrr_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the monthly MRR mart to each level of the calendar hierarchy."""
    return dashboard.build_calendar_rollup(
        revenue.mrr_monthly(Lineage(spark, data_dir).value)
    )
