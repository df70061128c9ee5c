"""Ingest delivered files and apply them incrementally to the warehouse tables."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.jobs.reporting import log, log_summary
from ebbtide.operators import cleaning, feeds, merging, repeats
from ebbtide.operators.frames import union_by_name
from ebbtide.operators.validation import require_no_violations
from ebbtide.schemas import FEED_FIELDS, SOURCE_FILE
from ebbtide.session import checkpoint, run_concurrently
from ebbtide.warehouse import Warehouse


def _stage_records(
    warehouse: Warehouse, lines: DataFrame, audit: DataFrame, kind: str
) -> DataFrame:
    files = audit.filter(F.col("feed_kind") == kind)
    records = feeds.get_accepted_records(lines, audit, kind)
    file_names = files.select(F.col("file_name").alias(SOURCE_FILE))
    with warehouse.table(f"feed_{kind}").upserting(
        records, clearing=file_names
    ) as staged:
        require_no_violations(
            feeds.find_row_count_mismatches(files, staged),
            "files that did not load in full",
        )
    return staged


def _log_rejected_files(warehouse: Warehouse, rejected: DataFrame) -> None:
    log_summary("refused file", rejected)
    paths = warehouse.path("feed_audit"), warehouse.path("feed_quarantine")
    log.info(
        "refused files: %d, listed in %s, with their lines in %s",
        rejected.count(),
        *paths,
    )


def get_rejected_files(warehouse: Warehouse) -> DataFrame:
    """Return the audit rows of all currently rejected files."""
    return warehouse.read("feed_audit").filter("NOT accepted")


def stage_deliveries(
    warehouse: Warehouse, lines: DataFrame, kinds: Iterable[str] = tuple(FEED_FIELDS)
) -> dict[str, DataFrame]:
    """Audit complete delivered files, stage the valid ones and quarantine the rest.

    Audit results go to ``feed_audit``, records to ``feed_<kind>`` and rejected lines to
    ``feed_quarantine``. A redelivered file replaces all data previously loaded under its name.
    Returns the newly staged records, keyed by feed kind.
    """
    kinds = list(kinds)
    lines = feeds.filter_by_kind(lines, kinds)
    audit = warehouse.table("feed_audit").upsert(feeds.audit_files(lines))
    quarantine = warehouse.table("feed_quarantine")
    results = run_concurrently(
        warehouse.spark,
        *[partial(_stage_records, warehouse, lines, audit, kind) for kind in kinds],
        lambda: quarantine.upsert(
            feeds.get_rejected_lines(lines, audit), clearing=audit
        ),
        lambda: _log_rejected_files(warehouse, audit.filter("NOT accepted")),
    )
    return dict(zip(kinds, results))


def read_staged_records(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read all staged records, keyed by feed kind."""
    return {kind: warehouse.read(f"feed_{kind}") for kind in FEED_FIELDS}


def delivery_status(warehouse: Warehouse) -> DataFrame:
    """Report the audit result, staged rows and quarantined lines for each delivered file."""
    staged = union_by_name(read_staged_records(warehouse).values())
    return feeds.delivery_status(
        warehouse.read("feed_audit"), staged, warehouse.read("feed_quarantine")
    )


def append_new_events(
    warehouse: Warehouse, raw: DataFrame, unseen: DataFrame | None = None
) -> DataFrame:
    """Append the staged billing events that are not yet in ``transactions``, and return them.

    Events are deduplicated against the table itself, so duplicates are detected however late they
    arrive and the append is idempotent. Only the month partitions for these rows are read.
    A caller that has just compared these rows with the table can pass the new events as ``unseen``.
    """
    table = warehouse.table("transactions")
    if unseen is None:
        events = repeats.deduplicate_and_cluster_by_plan(
            cleaning.cast_transactions(raw)
        ).drop("staged_rows")
        if not table.exists():
            return table.append(cleaning.flag_transactions(events), rebalance=False)
        events = checkpoint(events)
        unseen = merging.find_new_events(
            table.read_days(merging.collect_billing_dates(events)), events
        )
    return table.append(cleaning.flag_transactions(unseen))


def merge_transactions(
    warehouse: Warehouse, records: DataFrame, unseen: DataFrame | None = None
) -> DataFrame:
    """Merge staged records from complete files into ``transactions`` and return the new rows.

    Records with a missing account or an unparseable field are quarantined in
    ``rejected_feed_transactions``. For ``unseen``, see ``append_new_events``.
    """
    quarantine = warehouse.table("rejected_feed_transactions")
    files = records.select(SOURCE_FILE).distinct()
    new_transactions, _ = run_concurrently(
        warehouse.spark,
        lambda: append_new_events(
            warehouse, records.filter(merging.has_account()), unseen
        ),
        lambda: quarantine.upsert(
            merging.get_rejected_records(records), clearing=files
        ),
    )
    return new_transactions


def read_member_profiles(warehouse: Warehouse) -> DataFrame:
    """Read ``member_profiles``, initializing it from ``raw_members`` if it does not exist."""
    table = warehouse.table("member_profiles")
    if not table.exists():
        table.replace(merging.build_initial_profiles(warehouse.read("raw_members")))
    return table.read()


def upsert_profiles(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Upsert staged member records into ``member_profiles``.

    Returns all profiles, each with its change status relative to the initial load.
    """
    table = warehouse.table("member_profiles")
    latest_records = checkpoint(merging.get_latest_member_records(records))
    table.upsert(
        merging.build_profile_upserts(read_member_profiles(warehouse), latest_records)
    )
    return merging.select_published_profiles(table.read())


def apply_deliveries(
    warehouse: Warehouse,
    records: Mapping[str, DataFrame],
    then: Sequence[Callable[[Warehouse], object]] = (),
    unseen: DataFrame | None = None,
) -> None:
    """Apply staged transaction and member records, then run the downstream jobs in ``then``.

    For ``unseen``, see ``append_new_events``.
    """
    run_concurrently(
        warehouse.spark,
        lambda: merge_transactions(warehouse, records["transactions"], unseen),
        lambda: upsert_profiles(warehouse, records["members"]),
    )
    for job in then:
        job(warehouse)
