"""Daily job that applies deliveries for unprocessed days and publishes their metrics.

After a day is merged, its changes can no longer be identified in the tables, so its metrics are
computed and written to ``delivery_plan`` first. Merging is idempotent and ``delivery_log`` is
written last, so a run interrupted at any point is completed by the next one.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide import defaults
from ebbtide.jobs import deliveries, derived, metrics
from ebbtide.jobs.reporting import log_summary
from ebbtide.operators import delivery_days, feeds, merging
from ebbtide.operators.delivery_days import (
    DELIVERY_DATE_COLUMN,
    is_delivered_on,
    parse_delivery_date,
)
from ebbtide.operators.revenue import METRIC_COLUMNS
from ebbtide.schemas import FEED_FIELDS
from ebbtide.session import checkpoint
from ebbtide.warehouse import Warehouse

LOG_COLUMNS = (
    DELIVERY_DATE_COLUMN,
    *delivery_days.COUNT_COLUMNS,
    "active_customers",
    "mrr",
    "arpu",
)


def apply_delivery_days(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Audit and apply the files for each day not yet in ``delivery_log``, and return the full log.

    Files without a date in their name are skipped. Each day also gets a ``business_metrics`` row.
    The result is the same whether days are applied individually, in one batch or more than once.
    """
    plan_table = warehouse.table("delivery_plan")
    log_table = warehouse.table("delivery_log")
    if plan_table.exists() and (
        unfinished_days := _find_unlogged_days(warehouse, plan_table.read())
    ):
        _apply_and_log_days(warehouse, plan_table.read(), unfinished_days)

    lines = feeds.filter_by_kind(lines, FEED_FIELDS)
    days = _find_unlogged_days(
        warehouse,
        lines.withColumn(DELIVERY_DATE_COLUMN, parse_delivery_date("file_name")),
    )
    if days or not log_table.exists():
        # Files staged for these days by an earlier run may contain events missing from ``lines``.
        has_staged_files = _has_audited_files(warehouse, days)
        pending_lines = lines.filter(is_delivered_on(days, "file_name"))
        records = deliveries.stage_deliveries(warehouse, pending_lines)
        new_events = _find_new_events(warehouse, records["transactions"])
        daily_metrics = plan_table.replace(
            _compute_daily_metrics(warehouse, records, new_events, days)
        )
        _apply_and_log_days(
            warehouse,
            daily_metrics,
            days,
            unseen=None if has_staged_files else new_events.drop(DELIVERY_DATE_COLUMN),
        )
    return log_table.read()


def _find_unlogged_days(warehouse: Warehouse, df: DataFrame) -> list[date]:
    days = df.select(DELIVERY_DATE_COLUMN).distinct()
    if warehouse.table("delivery_log").exists():
        days = days.join(
            warehouse.read("delivery_log"), DELIVERY_DATE_COLUMN, "left_anti"
        )
    return [day for (day,) in days.collect() if day is not None]


def _has_audited_files(warehouse: Warehouse, days: Sequence[date]) -> bool:
    audit = warehouse.table("feed_audit")
    return (
        audit.exists()
        and not audit.read().filter(is_delivered_on(days, "file_name")).isEmpty()
    )


def _find_new_events(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    events = checkpoint(delivery_days.get_first_deliveries(records))
    existing_events = warehouse.table("transactions").read_days(
        merging.collect_billing_dates(events)
    )
    return checkpoint(merging.find_new_events(existing_events, events))


def _compute_daily_metrics(
    warehouse: Warehouse,
    records: dict[str, DataFrame],
    new_events: DataFrame,
    days: Sequence[date],
) -> DataFrame:
    transactions = warehouse.table("transactions")
    customers = warehouse.read("customers")
    accounts = checkpoint(
        new_events.groupBy("msno").agg(
            F.min(DELIVERY_DATE_COLUMN).alias(DELIVERY_DATE_COLUMN)
        )
    )
    new_customers = derived.build_customer_rows(warehouse, accounts).join(
        accounts, "msno"
    )
    new_customers = new_customers.join(
        merging.filter_by_accounts(customers, accounts), "msno", "left_anti"
    )
    # The first run writes an empty log even if there are no days to process.
    dates = days or [defaults.HISTORY_START]
    return delivery_days.aggregate_daily_metrics(
        delivery_days.get_file_counts(warehouse.read("feed_audit")),
        delivery_days.get_record_counts(records["transactions"]),
        delivery_days.get_event_counts(new_events),
        delivery_days.get_profile_change_counts(
            deliveries.read_member_profiles(warehouse), records["members"]
        ),
        delivery_days.get_customer_counts(customers, new_customers, dates),
        delivery_days.compute_revenue_totals(transactions.read(), new_events, dates),
    ).filter(F.col(DELIVERY_DATE_COLUMN).isin(days))


def _apply_and_log_days(
    warehouse: Warehouse,
    daily_metrics: DataFrame,
    days: Sequence[date],
    unseen: DataFrame | None = None,
) -> None:
    staged = deliveries.read_staged_records(warehouse)
    records = {kind: df.filter(is_delivered_on(days)) for kind, df in staged.items()}
    deliveries.apply_deliveries(
        warehouse, records, then=[derived.update_customers], unseen=unseen
    )
    snapshots = daily_metrics.select(
        F.col(DELIVERY_DATE_COLUMN).alias("as_of_date"), *METRIC_COLUMNS
    )
    metrics.upsert_snapshots(warehouse, snapshots)
    log_summary(
        "delivery day",
        warehouse.table("delivery_log").upsert(daily_metrics.select(*LOG_COLUMNS)),
    )
