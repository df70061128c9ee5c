"""Rebuild the clean customer and transaction tables from staging, and validate them."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ebbtide import defaults
from ebbtide.jobs.backlog import get_backlog
from ebbtide.jobs.reporting import log, log_summary
from ebbtide.operators import cleaning, validation
from ebbtide.session import checkpoint, run_concurrently
from ebbtide.sources.exports import write_customer_snapshot
from ebbtide.sources.tables import CommitMetadata, Table
from ebbtide.warehouse import Warehouse


def _write_customers(
    warehouse: Warehouse,
    billing_rows: DataFrame,
    label_file: str,
    notes: CommitMetadata | None = None,
) -> DataFrame:
    profiles = cleaning.parse_member_profiles(warehouse.read("raw_members"))
    labels = cleaning.get_churn_labels(warehouse.read("raw_train"), label_file)
    customers = cleaning.build_customers(billing_rows, profiles, labels)
    notes = {**(notes or {}), "label_file": label_file}
    with warehouse.table("customers").replacing(customers, notes) as written:
        validation.require_no_violations(
            validation.find_key_violations(written), "null or repeated customer ids"
        )
    return written


def _with_quarantine(
    warehouse: Warehouse, strict: bool, process: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Overwrite ``rejected_transactions`` and call ``process`` on the staged billing rows.

    With ``strict``, ``process`` runs only if no rows were rejected.
    """
    raw = warehouse.read("raw_transactions")

    def write_rejected() -> DataFrame:
        return warehouse.table("rejected_transactions").replace(
            cleaning.rejected_transactions(raw)
        )

    if strict:
        validation.require_no_violations(
            write_rejected(), "billing rows that cannot be typed"
        )
        return process(raw)
    return run_concurrently(warehouse.spark, lambda: process(raw), write_rejected)[0]


def build_customers(
    warehouse: Warehouse,
    label_file: str = defaults.LABEL_FILE,
    notes: CommitMetadata | None = None,
) -> DataFrame:
    """Overwrite ``customers``, failing before the commit if any id is null or duplicated."""
    return _write_customers(
        warehouse, warehouse.read("raw_transactions"), label_file, notes
    )


def build_transactions(
    warehouse: Warehouse, strict: bool = False, by_month: bool = True
) -> DataFrame:
    """Overwrite ``transactions``, and overwrite ``rejected_transactions`` with unparseable rows.

    With ``strict``, any rejected row fails the job and leaves ``transactions`` unchanged.

    Deliveries require ``by_month`` partitioning. If the table is only read in full, disabling it
    avoids a sort and keeps each plan's renewals together, so their account id compresses well on
    disk and in later shuffles. Compacting the table partitions it.
    """
    table = warehouse.table("transactions")
    if not by_month:
        table = Table(warehouse.spark, table.path)

    def write_transactions(raw: DataFrame) -> DataFrame:
        return table.replace(cleaning.transactions_by_plan(raw), rebalance=False)

    return _with_quarantine(warehouse, strict, write_transactions)


def build_clean_tables(warehouse: Warehouse) -> None:
    """Rebuild ``transactions`` and ``customers`` from the same staged rows.

    ``customers`` records the ``transactions`` version in its commit metadata, so the first delivery
    does not scan the full history for new accounts.
    """
    build_transactions(warehouse)
    build_customers(
        warehouse, notes=get_backlog(warehouse, "customers", rebuild=True).notes
    )


def rebuild_and_validate(
    warehouse: Warehouse, strict: bool = False, label_file: str = defaults.LABEL_FILE
) -> DataFrame:
    """Rebuild both clean tables and return all six checks on the written data, passed or failed.

    The staged billing rows are read once for the quarantine and once for everything else.
    """
    events = _with_quarantine(
        warehouse,
        strict,
        lambda raw: checkpoint(validation.aggregate_staged_events(raw)),
    )
    accepted = cleaning.flag_transactions(
        events.filter("accepted").select(*cleaning.EVENT_KEY_COLUMNS)
    )
    customers, transactions = run_concurrently(
        warehouse.spark,
        lambda: _write_customers(warehouse, events, label_file),
        lambda: warehouse.table("transactions").replace(accepted, rebalance=False),
    )
    audit = validation.compute_audit_counts(events, customers, transactions)
    counts = warehouse.table("cleaning_counts").replace(audit)
    checks = validation.build_cleaning_checks(counts)
    log_summary("cleaned", validation.build_cleaning_summary(counts))
    log_summary("check", checks)
    return checks


def clean_or_fail(
    warehouse: Warehouse, strict: bool = False, label_file: str = defaults.LABEL_FILE
) -> None:
    """Run ``rebuild_and_validate``; a failed check raises ``DataError`` to stop downstream jobs."""
    checks = rebuild_and_validate(warehouse, strict, label_file)
    validation.require_no_violations(
        checks.filter("NOT passed"), "failed cleaning checks"
    )


def export_customer_snapshot(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Export ``customers`` as plain Parquet for consumers outside the warehouse."""
    snapshot = write_customer_snapshot(warehouse.read("customers"), output_dir)
    log.info(
        "customer snapshot: rows=%d, columns=%d",
        snapshot.count(),
        len(snapshot.columns),
    )
    return snapshot
