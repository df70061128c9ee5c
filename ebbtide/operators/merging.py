"""Compute the inserts and updates needed to merge a delivery into a stored table.

The target table is usually far larger than the delivery. It is filtered to the delivery's dates or
accounts during the scan, so only the matching rows are shuffled.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.operators import cleaning
from ebbtide.operators.frames import broadcast_if_small, union_by_name
from ebbtide.schemas import PROFILE_COLUMNS, SOURCE_FILE


def has_account() -> Column:
    """Check that a record's account ID (``msno``) is neither null nor empty."""
    return F.coalesce(F.col("msno") != "", F.lit(False))


def get_rejected_records(incoming: DataFrame) -> DataFrame:
    """Return the incoming billing rows that have no account ID or fail to parse."""
    missing_id_rows = incoming.filter(~has_account()).withColumn(
        "bad_column", F.lit("msno")
    )
    return union_by_name(
        [
            missing_id_rows,
            cleaning.rejected_transactions(incoming.filter(has_account())),
        ]
    )


def collect_billing_dates(events: DataFrame) -> list[date | None]:
    """Collect the distinct transaction dates. Their low cardinality is safe for the driver."""
    return [day for (day,) in events.select("transaction_date").distinct().collect()]


def filter_by_accounts(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the rows whose ``msno`` is in ``accounts``, which must be materialized."""
    return df.join(broadcast_if_small(accounts.select("msno")), "msno", "left_semi")


def find_new_events(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``incoming`` events that are not in ``existing``.

    ``incoming`` must be typed, deduplicated and materialized.
    """
    # A struct join key gives the null-safe field comparison needed to match events.
    event_key = F.struct(*cleaning.EVENT_KEY_COLUMNS).alias("event")
    non_key_columns = [
        name for name in incoming.columns if name not in cleaning.EVENT_KEY_COLUMNS
    ]
    incoming_keys = broadcast_if_small(incoming).select(event_key)
    matched_keys = existing.select(event_key).join(incoming_keys, "event", "left_semi")
    new_events = incoming.select(event_key, *non_key_columns).join(
        matched_keys, "event", "left_anti"
    )
    return new_events.select("event.*", *non_key_columns)


def build_initial_profiles(raw_members: DataFrame) -> DataFrame:
    """Build the initial profile table, before any delivery is applied.

    Each row stores its ``original`` profile and the source line of its last update, which makes
    applying deliveries idempotent and order-independent.
    """
    return raw_members.select(
        "msno",
        cleaning.parse_profile().alias("profile"),
        F.col(SOURCE_FILE).alias("source_file"),
        F.lit(None).cast("long").alias("line_no"),
    ).withColumn("original", F.col("profile"))


def get_latest_member_records(incoming: DataFrame, *group_columns: str) -> DataFrame:
    """Return the latest member record per account and ``group_columns``, by file name and line."""
    value_columns = incoming.drop(
        "msno", *group_columns, SOURCE_FILE, "line_no"
    ).columns
    return (
        incoming.filter(has_account())
        .groupBy("msno", *group_columns)
        .agg(F.max(F.struct(SOURCE_FILE, "line_no", *value_columns)).alias("latest"))
        .select("msno", *group_columns, "latest.*")
    )


def build_profile_upserts(existing: DataFrame, latest_records: DataFrame) -> DataFrame:
    """Build profile upserts from the materialized output of ``get_latest_member_records``.

    A record replaces the whole profile unless a later line has already been applied.
    """
    applied_versions = filter_by_accounts(existing, latest_records).selectExpr(
        "msno", "original", "source_file AS applied_file", "line_no AS applied_line"
    )
    return (
        latest_records.withColumnRenamed(SOURCE_FILE, "source_file")
        .join(applied_versions, "msno", "left")
        .filter(
            "applied_line IS NULL OR source_file > applied_file"
            " OR (source_file = applied_file AND line_no >= applied_line)"
        )
        .withColumn("profile", cleaning.parse_profile())
        .select(*existing.columns)
    )


def select_published_profiles(profiles: DataFrame) -> DataFrame:
    """Return the current profiles, each marked ``inserted``, ``updated`` or ``unchanged``."""
    change_type = (
        F.when(F.col("original").isNull(), "inserted")
        .when(F.col("profile") == F.col("original"), "unchanged")
        .otherwise("updated")
    )
    profile_fields = [f"profile.{name}" for name in PROFILE_COLUMNS]
    return profiles.select(
        "msno", *profile_fields, change_type.alias("change_type"), "source_file"
    )
