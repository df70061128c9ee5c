"""Deduplicate typed billing events with low shuffle volume and memory usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.bit_fields import pack, unpack
from ebbtide.operators.accounts import per_account

EVENTS_PER_TASK = 500_000

_PACKED_FIELDS = {
    "_offer": {
        "plan_list_price": "int",
        "payment_method_id": "smallint",
        "is_auto_renew": "boolean",
        "is_cancel": "boolean",
    },
    "_payment": {"actual_amount_paid": "int", "payment_plan_days": "smallint"},
    "_dates": {"transaction_date": "date", "stated_expire_date": "date"},
}

# Bucket widths for the event date and the days to expiry. Events are only collected into the same
# array if both buckets match, which bounds the array size however many events an account has.
_DAY_BUCKET_SIZE = 1024
_TERM_BUCKET_SIZE = 64


def pack_events(events: DataFrame) -> DataFrame:
    """Bit-pack the eight typed event columns into three numeric columns."""
    packed_columns = {column: pack(types) for column, types in _PACKED_FIELDS.items()}
    return events.withColumns(packed_columns).drop(
        *[name for types in _PACKED_FIELDS.values() for name in types]
    )


def _unpack_events(packed: DataFrame, *columns: str) -> DataFrame:
    unpacked_columns = {}
    for column, types in _PACKED_FIELDS.items():
        unpacked_columns |= unpack(column, types)
    return packed.withColumns(unpacked_columns).select(*columns)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, partitioning them evenly regardless of account skew."""
    return _unpack_events(pack_events(events).distinct(), *events.columns)


def deduplicate_by_account(
    events: DataFrame, raw: DataFrame, events_per_task: int = EVENTS_PER_TASK
) -> DataFrame:
    """Deduplicate the events parsed from ``raw`` in tasks of about ``events_per_task`` rows.

    A plain ``distinct`` first buffers every row of an input split, even if few are duplicates.
    """
    deduplicated = per_account(
        pack_events(events), lambda df: df.distinct(), events_per_task, raw
    )
    return _unpack_events(deduplicated, *events.columns)


def deduplicate_and_cluster_by_plan(events: DataFrame) -> DataFrame:
    """Deduplicate events and cluster renewals by account and plan.

    The account id makes up most of an event's size, so events that differ only in their dates are
    shuffled as one row that stores the id once. ``staged_rows`` sums to the input row count: each
    group's duplicates are counted on its first event.
    """
    epoch_day = "unix_date(coalesce(transaction_date, stated_expire_date))"
    term_days = "datediff(stated_expire_date, transaction_date)"
    bucket = F.expr(
        f"xxhash64({epoch_day} div {_DAY_BUCKET_SIZE}, {term_days} div {_TERM_BUCKET_SIZE})"
    )
    packed = pack_events(events.withColumn("_band", bucket))
    deduplicated = (
        packed.groupBy(*packed.drop("_dates").columns)
        .agg(F.collect_set("_dates").alias("_renewals"), F.count("*").alias("_rows"))
        .withColumn("_repeats", F.col("_rows") - F.size("_renewals"))
        .select("*", F.posexplode("_renewals").alias("_place", "_dates"))
        .withColumn("staged_rows", F.expr("if(_place = 0, 1 + _repeats, 1)"))
    )
    return _unpack_events(deduplicated, *events.columns, "staged_rows")
