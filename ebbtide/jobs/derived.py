"""Incrementally update the tables derived from ``transactions``.

Each job does a full rebuild on request, if its table is missing, or if ``transactions`` was
overwritten or the settings changed. Otherwise it recomputes only what the appended rows affect.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide import defaults
from ebbtide.jobs.backlog import get_backlog
from ebbtide.jobs.reporting import log_summary
from ebbtide.operators import activity, cleaning, cohorts, features, merging, revenue
from ebbtide.operators.frames import add_pushdown_barrier, union_by_name
from ebbtide.operators.subscriptions import (
    aggregate_billing_days,
    merge_billing_days,
    subscription_value,
    with_coverage_ends,
)
from ebbtide.operators.validation import find_key_violations, require_no_violations
from ebbtide.session import checkpoint, run_concurrently
from ebbtide.sources.tables import Table
from ebbtide.warehouse import JOB_STATE, Warehouse

# Transaction columns needed for monthly revenue and cohorts, in addition to the account id.
_COVERAGE_INPUT_COLUMNS = (
    "transaction_date",
    "membership_expire_date",
    "payment_plan_days",
    "actual_amount_paid",
    "expire_date_valid",
    "plan_days_valid",
)


def _get_distinct_accounts(df: DataFrame) -> DataFrame:
    return checkpoint(df.select("msno").distinct())


def _get_label_file(warehouse: Warehouse) -> str:
    """Return the label file used to build ``customers``, so updates use the same labels."""
    return warehouse.table("customers").notes().get("label_file", defaults.LABEL_FILE)


def build_customer_rows(warehouse: Warehouse, accounts: DataFrame) -> DataFrame:
    """Build ``customers`` rows for new or existing ``accounts``, which must be materialized."""
    members = merging.filter_by_accounts(warehouse.read("raw_members"), accounts)
    raw_labels = merging.filter_by_accounts(warehouse.read("raw_train"), accounts)
    labels = cleaning.get_churn_labels(raw_labels, _get_label_file(warehouse))
    return cleaning.build_customers(
        accounts, cleaning.parse_member_profiles(members), labels
    )


def update_customers(warehouse: Warehouse) -> None:
    """Insert accounts that first appear in the appended transactions into ``customers``."""
    backlog = get_backlog(warehouse, "customers")
    if backlog.is_empty:
        return
    table = warehouse.table("customers")
    accounts = _get_distinct_accounts(
        backlog.transactions if backlog.added is None else backlog.added
    )
    if table.exists():
        existing_accounts = merging.filter_by_accounts(table.read(), accounts).select(
            "msno"
        )
        accounts = _get_distinct_accounts(accounts.exceptAll(existing_accounts))
    metadata = {**backlog.notes, "label_file": _get_label_file(warehouse)}
    table.upsert(build_customer_rows(warehouse, accounts), metadata)


def update_features(
    warehouse: Warehouse, cutoff: date = defaults.CUTOFF, rebuild: bool = False
) -> None:
    """Update ``customer_features``, failing before the commit if any id is duplicated.

    Each row stores a summary of the customer's transactions. Appended transactions dated on or
    before the cutoff are merged into these summaries, so earlier transactions are not reread.
    """
    settings = {"cutoff": cutoff, "label_file": _get_label_file(warehouse)}
    backlog = get_backlog(warehouse, "customer_features", rebuild, **settings)
    if backlog.is_empty:
        return
    table = warehouse.table("customer_features")
    if backlog.added is None:
        write = table.replacing
        customers = warehouse.read("customers")
        summaries = backlog.per_account(
            lambda df: features.build_billing_summaries(df, cutoff)
        )
    else:
        new_summaries = checkpoint(
            features.build_billing_summaries(backlog.added, cutoff)
        )
        write = table.upserting
        customers = build_customer_rows(warehouse, new_summaries)
        stored_summaries = merging.filter_by_accounts(
            table.read(), new_summaries
        ).select("msno", f"{JOB_STATE}.summary.*")
        summaries = features.merge_summaries(stored_summaries, new_summaries)
    state = F.struct("summary", F.lit(backlog.added is not None).alias("refreshed"))
    features_df = features.build_features_with_summary(customers, summaries, cutoff)
    with write(
        features_df.withColumn(JOB_STATE, state).drop("summary"), backlog.notes
    ) as written:
        published = written.drop(JOB_STATE)
        run_concurrently(
            warehouse.spark,
            lambda: require_no_violations(
                find_key_violations(published), "repeated ids among the features"
            ),
            lambda: log_summary(
                "features written", features.summarize_features(published)
            ),
        )


def get_features_with_refresh_flag(warehouse: Warehouse) -> DataFrame:
    """Return the stored features, flagging rows updated since the last rebuild as ``refreshed``."""
    features_df = warehouse.table("customer_features").read()
    return features_df.select("*", f"{JOB_STATE}.refreshed").drop(JOB_STATE)


def update_mrr_monthly(
    warehouse: Warehouse,
    first_month: date = defaults.HISTORY_START,
    last_month: date = defaults.HISTORY_END,
    rebuild: bool = False,
) -> None:
    """Update ``mrr_monthly``, including its growth metrics.

    A late-arriving event can shorten a customer's earlier coverage, so the affected customers' old
    contribution is subtracted from each month's stored totals and their new one is added. Both come
    from ``billing_timeline``, reading only coverage that extends into the month of the earliest new
    event or later. The timeline is built on the first update and rebuilt if an interrupted run left
    it out of sync with the mart. A ``rebuild`` does not use it.
    """
    period = {"first_month": first_month, "last_month": last_month}
    backlog = get_backlog(warehouse, "mrr_monthly", rebuild, **period)
    mart = warehouse.table("mrr_monthly")
    timeline = warehouse.table("billing_timeline")
    if rebuild:
        monthly_totals = backlog.per_account(
            lambda df: revenue.compute_monthly_totals(
                _compute_billing_days(df, last_month), **period
            )
        ).transform(revenue.merge_totals)
    elif backlog.added is None or timeline.notes() != mart.notes():
        billing_days = backlog.per_account(
            lambda df: with_coverage_ends(_compute_billing_days(df, last_month))
        )
        monthly_totals = revenue.compute_timeline_totals(
            timeline.replace(billing_days, backlog.notes), **period
        )
    elif backlog.is_empty:
        return
    else:
        existing_days, merged_days = _get_affected_billing_days(
            timeline, _compute_billing_days(backlog.added, last_month), last_month
        )
        timeline.upsert(with_coverage_ends(merged_days), backlog.notes)
        contributions = (
            revenue.compute_monthly_totals(billing_days, **period)
            for billing_days in (existing_days, merged_days)
        )
        monthly_totals = revenue.restate_totals(mart.read(), *contributions)
    mart.replace(revenue.with_monthly_metrics(monthly_totals), backlog.notes)


def rebuild_history_marts(
    warehouse: Warehouse,
    first_month: date = defaults.HISTORY_START,
    last_month: date = defaults.HISTORY_END,
) -> None:
    """Rebuild ``mrr_monthly`` and ``cohort_retention``, shuffling the transactions only once."""
    period = {"first_month": first_month, "last_month": last_month}
    backlog = get_backlog(warehouse, "mrr_monthly", rebuild=True, **period)

    def compute_totals(df: DataFrame) -> DataFrame:
        # Spark reuses the shuffle only if neither mart's filters are pushed down below it.
        shared_df = add_pushdown_barrier(df, _COVERAGE_INPUT_COLUMNS)
        monthly_revenue = revenue.compute_monthly_totals(
            _compute_billing_days(shared_df, last_month), **period
        )
        return union_by_name(
            [monthly_revenue, cohorts.count_active_customers(shared_df)]
        )

    totals = checkpoint(backlog.per_account(compute_totals))
    monthly_totals = revenue.merge_totals(totals.filter("month IS NOT NULL"))
    retention = cohorts.compute_retention_from_counts(totals.filter("month IS NULL"))
    monthly_mrr = revenue.with_monthly_metrics(monthly_totals)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("mrr_monthly").replace(monthly_mrr, backlog.notes),
        lambda: warehouse.table("cohort_retention").replace(retention),
    )


def _compute_billing_days(transactions: DataFrame, last_month: date) -> DataFrame:
    in_range = F.col("transaction_date") <= F.last_day(F.lit(last_month))
    return aggregate_billing_days(subscription_value(transactions.filter(in_range)))


def _get_affected_billing_days(
    timeline: Table, new_days: DataFrame, last_month: date
) -> tuple[DataFrame, DataFrame]:
    """Return the billing days that ``new_days`` can affect, before and after the merge."""
    new_days = checkpoint(new_days)
    start_month = (
        new_days.select(F.trunc(F.min("transaction_date"), "month")).first()[0]
        or last_month
    )
    active_coverage = timeline.read_from_month(start_month).filter(
        F.col("end_d") > start_month
    )
    existing_days = checkpoint(
        merging.filter_by_accounts(active_coverage, new_days).select(*new_days.columns)
    )
    return existing_days, merge_billing_days(existing_days.union(new_days))


def update_daily_billing(warehouse: Warehouse, rebuild: bool = False) -> None:
    """Update ``daily_billing`` by re-aggregating the days that have new transactions."""
    backlog = get_backlog(warehouse, "daily_billing", rebuild)
    if backlog.is_empty:
        return
    table = warehouse.table("daily_billing")
    if backlog.added is None:
        table.replace(activity.daily_billing(backlog.transactions), backlog.notes)
    else:
        affected_transactions = warehouse.table("transactions").read_days(
            merging.collect_billing_dates(backlog.added)
        )
        table.upsert(activity.daily_billing(affected_transactions), backlog.notes)
