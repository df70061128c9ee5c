"""Maintain the business metrics history and the monthly active-customer sketches."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide import defaults
from ebbtide.jobs.reporting import log_summary, timestamp_literal
from ebbtide.operators import revenue, sketches
from ebbtide.warehouse import Warehouse


def snapshot_metrics(
    warehouse: Warehouse,
    as_of_dates: Sequence[date] = (defaults.CUTOFF,),
    computed_at: datetime | None = None,
    run_no: int | None = None,
) -> DataFrame:
    """Upsert one row per date into ``business_metrics`` and return the full history.

    Rows for other dates are unchanged. Upserted rows include ``computed_at`` and, if provided,
    ``run_no``. The ``subscription_value`` view is also available to downstream jobs.
    """
    subscriptions_df = warehouse.read("subscription_value")
    snapshots_df = revenue.business_metrics(
        subscriptions_df, warehouse.read("customers"), as_of_dates
    )
    return upsert_snapshots(warehouse, snapshots_df, computed_at, run_no)


def upsert_snapshots(
    warehouse: Warehouse,
    snapshots_df: DataFrame,
    computed_at: datetime | None = None,
    run_no: int | None = None,
) -> DataFrame:
    """Upsert precomputed snapshots and return the full history. See ``snapshot_metrics``."""
    audit_columns = {
        "computed_at": timestamp_literal(computed_at),
        "run_no": F.lit(run_no).cast("int"),
    }
    metrics_table = warehouse.table("business_metrics")
    log_summary(
        "metrics", metrics_table.upsert(snapshots_df.withColumns(audit_columns))
    )
    return metrics_table.read()


def sketch_active_customers(warehouse: Warehouse) -> DataFrame:
    """Overwrite ``monthly_customer_sketches`` and return estimates from the stored sketches."""
    sketches_df = sketches.build_monthly_customer_sketches(
        warehouse.read("subscription_value")
    )
    stored_df = warehouse.table("monthly_customer_sketches").replace(sketches_df)
    return sketches.estimate_active_customers(stored_df)
