"""Parse the string-typed staging tables into typed customers and billing events."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide import defaults
from ebbtide.functions import parsing
from ebbtide.operators import repeats
from ebbtide.operators.frames import add_pushdown_barrier
from ebbtide.schemas import SOURCE_FILE, TRANSACTION_COLUMNS

# Fields whose parse failures reject a row, in the order in which errors are reported.
_FIELD_PARSERS = {
    "payment_method_id": partial(parsing.parse_integer, sql_type="smallint"),
    "payment_plan_days": partial(parsing.parse_integer, sql_type="smallint"),
    "plan_list_price": parsing.parse_integer,
    "actual_amount_paid": parsing.parse_integer,
    "transaction_date": parsing.parse_compact_date,
    "membership_expire_date": parsing.parse_compact_date,
}

# Billing events have no id, so these typed columns form the deduplication key. The key uses the
# original expiry date, even when cleaning nulls it as out of range.
EVENT_KEY_COLUMNS = (
    "msno",
    "payment_method_id",
    "payment_plan_days",
    "plan_list_price",
    "actual_amount_paid",
    "is_auto_renew",
    "is_cancel",
    "transaction_date",
    "stated_expire_date",
)


def prefilter_billed_by(raw: DataFrame, day: date) -> DataFrame:
    """Filter out staged rows that cannot be events dated on or before ``day``.

    Unlike a filter on the typed date, this string filter is pushed down to the scan, before parsing.
    """
    return raw.filter(F.col("transaction_date") <= parsing.format_compact_date(day))


def prefilter_active_on(raw: DataFrame, days: Sequence[date]) -> DataFrame:
    """Filter out staged rows that start after the latest of ``days`` or expire by the earliest."""
    is_unexpired = F.col("membership_expire_date") > parsing.format_compact_date(
        min(days)
    )
    return prefilter_billed_by(raw, max(days)).filter(is_unexpired)


def parse_transactions(raw: DataFrame) -> DataFrame:
    """Add the typed values as ``event`` and the first unparseable column as ``bad_column``."""
    typed_columns = {
        f"typed_{name}": parse(name) for name, parse in _FIELD_PARSERS.items()
    }
    error_cases = " ".join(
        f"WHEN typed_{name} IS NULL AND {name} IS NOT NULL THEN '{name}'"
        for name in _FIELD_PARSERS
    )
    event = F.struct(
        "msno",
        F.col("typed_payment_method_id").alias("payment_method_id"),
        F.col("typed_payment_plan_days").alias("payment_plan_days"),
        F.col("typed_plan_list_price").alias("plan_list_price"),
        F.col("typed_actual_amount_paid").alias("actual_amount_paid"),
        parsing.parse_flag("is_auto_renew").alias("is_auto_renew"),
        parsing.parse_flag("is_cancel").alias("is_cancel"),
        F.col("typed_transaction_date").alias("transaction_date"),
        F.col("typed_membership_expire_date").alias("stated_expire_date"),
    )
    return add_pushdown_barrier(
        raw.withColumns(typed_columns), list(typed_columns)
    ).select(
        *raw.columns,
        event.alias("event"),
        F.expr(f"CASE {error_cases} END AS bad_column"),
    )


def rejected_transactions(raw: DataFrame) -> DataFrame:
    """Return the staged rows that fail parsing, unchanged, with the first invalid column."""
    return parse_transactions(raw).filter("bad_column IS NOT NULL").drop("event")


def cast_transactions(raw: DataFrame) -> DataFrame:
    """Return the typed values of every row that parses, without deduplicating."""
    return parse_transactions(raw).filter("bad_column IS NULL").select("event.*")


def flag_transactions(
    events: DataFrame, expiry_range: tuple[date, date] = defaults.EXPIRY_RANGE
) -> DataFrame:
    """Flag invalid expiry dates and plan lengths, and null the invalid dates. All rows are kept."""
    is_valid_expiry = F.col("stated_expire_date").between(*expiry_range)
    return events.withColumns(
        {
            "membership_expire_date": F.when(
                is_valid_expiry, F.col("stated_expire_date")
            ),
            "expire_date_valid": is_valid_expiry,
            "plan_days_valid": F.col("payment_plan_days") > 0,
        }
    )


def cast_and_flag_transactions(
    raw: DataFrame, expiry_range: tuple[date, date] = defaults.EXPIRY_RANGE
) -> DataFrame:
    """Clean rows without deduplicating, which avoids a shuffle when duplicates have no effect."""
    return flag_transactions(cast_transactions(raw), expiry_range)


def clean_transactions(
    raw: DataFrame, expiry_range: tuple[date, date] = defaults.EXPIRY_RANGE
) -> DataFrame:
    """Parse, deduplicate and flag billing events, regardless of source file or raw formatting.

    ``stated_expire_date`` stays in the table so that a later merge recognizes resent events.
    """
    return flag_transactions(
        repeats.deduplicate_events(cast_transactions(raw)), expiry_range
    )


def transactions_by_account(
    raw: DataFrame, expiry_range: tuple[date, date] = defaults.EXPIRY_RANGE
) -> DataFrame:
    """Return the same rows as ``clean_transactions``, with task size bounded as the history grows.

    This requires an extra pass over the ids in ``raw``, which must be stored or checkpointed.
    """
    return flag_transactions(
        repeats.deduplicate_by_account(cast_transactions(raw), raw), expiry_range
    )


def transactions_by_plan(
    raw: DataFrame, expiry_range: tuple[date, date] = defaults.EXPIRY_RANGE
) -> DataFrame:
    """Return the same rows as ``clean_transactions``, with renewals clustered by plan.

    This trades a sort for a much smaller shuffle. Use it before writing or aggregating by account.
    """
    events = repeats.deduplicate_and_cluster_by_plan(cast_transactions(raw)).drop(
        "staged_rows"
    )
    return flag_transactions(events, expiry_range)


def select_published_transactions(
    transactions: DataFrame, *extra_columns: str
) -> DataFrame:
    """Select the analyst-facing columns, omitting the merge-only ``stated_expire_date``."""
    return transactions.select(*TRANSACTION_COLUMNS, *extra_columns)


def parse_profile(age_range: tuple[int, int] = defaults.AGE_RANGE) -> Column:
    """Parse a staged member row into a profile struct. Invalid fields become null."""
    return F.struct(
        parsing.parse_code("city").alias("city"),
        parsing.parse_age("bd", age_range).alias("bd_clean"),
        parsing.empty_to_null("gender").alias("gender"),
        parsing.parse_code("registered_via").alias("registered_via"),
        parsing.parse_compact_date("registration_init_time").alias("registration_date"),
    )


def parse_member_profiles(
    raw_members: DataFrame, age_range: tuple[int, int] = defaults.AGE_RANGE
) -> DataFrame:
    """Return the typed profile of every member, billed or not."""
    profiles = raw_members.select("msno", parse_profile(age_range).alias("profile"))
    return profiles.select("msno", "profile.*")


def get_churn_labels(
    raw_train: DataFrame, label_file: str = defaults.LABEL_FILE
) -> DataFrame:
    """Return ``msno`` and ``is_churn`` for the accounts labeled in ``label_file``."""
    is_labeled_in_file = (F.col(SOURCE_FILE) == label_file) & F.col(
        "is_churn"
    ).isNotNull()
    label = parsing.parse_flag("is_churn").alias("is_churn")
    return raw_train.filter(is_labeled_in_file).select("msno", label)


def build_account_details(profiles: DataFrame, labels: DataFrame) -> DataFrame:
    """Build the customer table's columns for every account with a profile or a label.

    When the billed accounts are already known, this avoids a pass over the transactions.
    """
    return profiles.join(labels, "msno", "full")


def build_customers(billed_accounts: DataFrame, *details: DataFrame) -> DataFrame:
    """Left-join the distinct ``billed_accounts`` to their profiles, labels or other ``details``."""
    customers = billed_accounts.select("msno").distinct()
    for detail in details:
        customers = customers.join(detail, "msno", "left")
    return customers
