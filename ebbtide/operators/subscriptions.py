"""Monthly values, active subscriptions and coverage intervals derived from billing events.

The same events produce two timelines with different uses:

* A subscription is *active* on a day if it is the customer's latest unexpired one. An older plan
  becomes active again when a newer one expires first. Point-in-time metrics use this.
* An event *covers* the days until it expires or is permanently superseded by the next event, and
  always at least its transaction date. The monthly revenue mart, cohorts and spells use this.

Cancellations get no special handling; they take effect only through their expiry date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ebbtide import defaults
from ebbtide.functions.dates import (
    date_literals,
    explode_months,
    month_index,
    month_start,
)
from ebbtide.functions.order_keys import build_sort_key
from ebbtide.functions.rounding import money_ratio

# Sort columns for a customer's events: the last in ascending order is the latest. Nulls sort first.
EVENT_ORDER = ("transaction_date", "membership_expire_date", "monthly_value")

# Maximum number of salt buckets used to sort the events of one account and day.
_DAY_SALT_BUCKETS = 1024
# Use several salts per partition so that a skewed day is spread out even with few partitions.
_SALTS_PER_PARTITION = 4


def is_valid_event() -> Column:
    """Return whether a clean transaction has both a valid expiry date and a valid plan length."""
    return F.col("expire_date_valid") & F.col("plan_days_valid")


def is_purchase() -> Column:
    """Return whether a transaction is valid and not a cancellation, which duplicates a payment."""
    return is_valid_event() & ~F.col("is_cancel").eqNullSafe(True)


def billing_day_window() -> WindowSpec:
    """Return a per-customer window ordered by date. Requires one row per customer and day."""
    return Window.partitionBy("msno").orderBy("transaction_date")


def monthly_value(days_per_month: int = defaults.DAYS_PER_MONTH) -> Column:
    """Normalize a payment to a monthly amount so that plans of different lengths are comparable."""
    scaled_amount = F.col("actual_amount_paid").cast("long") * days_per_month
    return money_ratio(scaled_amount, F.col("payment_plan_days")).alias("monthly_value")


def subscription_value(
    transactions: DataFrame,
    days_per_month: int = defaults.DAYS_PER_MONTH,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return valid events with their ``monthly_value``, including free plans and cancellations."""
    return transactions.filter(is_valid_event()).select(
        "msno",
        "transaction_date",
        "membership_expire_date",
        monthly_value(days_per_month),
        *keep,
    )


def _get_latest_event(events: DataFrame, *keys: str) -> DataFrame:
    latest_columns = [
        F.max_by(name, build_sort_key(events, EVENT_ORDER[:position])).alias(name)
        for position, name in enumerate(EVENT_ORDER, 1)
    ]
    return events.groupBy(*keys).agg(*latest_columns)


def _overlaps_date_range(first_day: Column | date, last_day: Column | date) -> Column:
    return (F.col("transaction_date") <= last_day) & (
        F.col("membership_expire_date") > first_day
    )


def filter_overlapping_plans(events: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Keep the events that could be active between the earliest and latest of ``dates``."""
    return events.filter(_overlaps_date_range(min(dates), max(dates)))


def get_active_subscriptions(
    events: DataFrame, cutoff: date = defaults.CUTOFF
) -> DataFrame:
    """Return each customer's active subscription on ``cutoff``, omitting inactive customers."""
    return _get_latest_event(
        events.filter(_overlaps_date_range(cutoff, cutoff)), "msno"
    )


def get_active_on_dates(
    events: DataFrame, dates: Sequence[date], known_from: Column | None = None
) -> DataFrame:
    """Return each customer's active subscription per ``as_of_date``, for a short list of dates.

    An event is ignored on dates before its ``known_from``; null means it was always known.
    """
    as_of_dates = F.expr(f"array({date_literals(dates)})")
    if known_from is not None:
        as_of_dates = F.filter(
            as_of_dates, lambda day: known_from.isNull() | (known_from <= day)
        )
    as_of_date = F.explode(
        F.filter(as_of_dates, lambda day: _overlaps_date_range(day, day))
    )
    candidates = filter_overlapping_plans(events, dates)
    return _get_latest_event(
        candidates.withColumn("as_of_date", as_of_date), "msno", "as_of_date"
    )


def get_active_at_month_ends(
    events: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return each customer's active subscription at each month end, keyed by ``month_index``."""
    months = explode_months(
        month_index("transaction_date"),
        month_index("membership_expire_date") - 1,
        within=(first_month, last_month),
    )
    dated_events = events.filter("transaction_date IS NOT NULL")
    return _get_latest_event(dated_events.select("*", months), "msno", "month_index")


def merge_billing_days(billing_days: DataFrame) -> DataFrame:
    """Merge partial ``aggregate_billing_days`` results computed from disjoint sets of events."""
    intraday_sort_key = build_sort_key(billing_days, EVENT_ORDER[1:])
    return billing_days.groupBy("msno", "transaction_date").agg(
        F.max("membership_expire_date").alias("membership_expire_date"),
        F.max_by("monthly_value", intraday_sort_key).alias("monthly_value"),
        F.sum("n_events").alias("n_events"),
        F.sum("day_value").alias("day_value"),
    )


def aggregate_billing_days(events: DataFrame) -> DataFrame:
    """Return the latest event, ``n_events`` and summed ``day_value`` per customer and day."""
    initial_aggregates = {"n_events": F.lit(1), "day_value": F.col("monthly_value")}
    return merge_billing_days(
        events.filter("transaction_date IS NOT NULL").withColumns(initial_aggregates)
    )


def coverage_bounds(window: WindowSpec) -> list[Column]:
    """Return ``start_d`` and the exclusive ``end_d`` of an event's coverage interval."""
    expiry_or_next_start = F.least(
        "membership_expire_date", F.lead("transaction_date").over(window)
    )
    end = F.greatest(expiry_or_next_start, F.date_add("transaction_date", 1))
    return [F.col("transaction_date").alias("start_d"), end.alias("end_d")]


def build_coverage_timeline(billing_days: DataFrame) -> DataFrame:
    """Build non-overlapping coverage intervals, one per customer and billing day.

    The day's latest event defines the interval. Earlier events cover only that day, and are
    included in ``n_events`` and ``day_value``. ``next_start`` is the next interval's start.
    """
    return billing_days.select(
        "msno",
        *coverage_bounds(billing_day_window()),
        F.lead("transaction_date").over(billing_day_window()).alias("next_start"),
        "monthly_value",
        "n_events",
        "day_value",
    )


def with_coverage_ends(billing_days: DataFrame) -> DataFrame:
    """Add ``end_d`` and ``latest_end``, the end date if no later event truncated the interval.

    Late-arriving events can move ``end_d`` in either direction, but ``latest_end`` only forward.
    ``followed_in_month`` flags whether the customer's next interval starts in the last month that
    this one overlaps.
    """
    _, end = coverage_bounds(billing_day_window())
    untruncated_end = F.greatest(
        "membership_expire_date", F.date_add("transaction_date", 1)
    )
    followed_in_month = (
        F.trunc(F.lead("transaction_date").over(billing_day_window()), "month") < end
    )
    return billing_days.select(
        "*",
        end,
        untruncated_end.alias("latest_end"),
        followed_in_month.alias("followed_in_month"),
    )


def compute_subscription_coverage(events: DataFrame) -> DataFrame:
    """Compute the coverage interval of every event that has a transaction date.

    An event superseded on the same day covers only that day. To limit skew, such events are first
    detected within salt buckets and stay partitioned by bucket, so the per-customer window sorts
    a bounded number of events per day.
    """
    value_salt = F.pmod(F.hash("monthly_value"), F.lit(_SALTS_PER_PARTITION))
    salt = (
        F.spark_partition_id() * _SALTS_PER_PARTITION + value_salt
    ) % _DAY_SALT_BUCKETS
    is_superseded = F.col("superseded")
    salted_day_window = Window.partitionBy("msno", "transaction_date", "salt").orderBy(
        *EVENT_ORDER
    )
    superseded_bucket = F.when(is_superseded, F.hash("transaction_date", "salt"))
    timeline_window = Window.partitionBy("msno", superseded_bucket).orderBy(
        *EVENT_ORDER
    )
    end = F.when(is_superseded, F.date_add("start_d", 1)).otherwise(F.col("end_d"))
    return (
        events.filter("transaction_date IS NOT NULL")
        .withColumn("salt", salt)
        .withColumn(
            "superseded", F.lead("transaction_date").over(salted_day_window).isNotNull()
        )
        .select(
            "msno", "monthly_value", is_superseded, *coverage_bounds(timeline_window)
        )
        .select("msno", "monthly_value", "start_d", end.alias("end_d"))
    )


def month_index_bounds() -> tuple[Column, Column]:
    """Return the ``month_index`` of an interval's first and last day."""
    return month_index("start_d"), month_index(F.date_sub("end_d", 1))


def explode_interval_months(
    intervals: DataFrame,
    first_month: date = defaults.HISTORY_START,
    last_month: date = defaults.HISTORY_END,
) -> DataFrame:
    """Explode each interval into one row per ``month_index`` it overlaps within the range."""
    return intervals.select(
        "*", explode_months(*month_index_bounds(), within=(first_month, last_month))
    )


def build_active_day_bitmasks(
    events: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Build a bitmask of active ``days`` for each plan and ``month``.

    Bit 0 is the first day of the month. A plan is active from its start until its expiry, except on
    days covered by a newer plan of the same customer. Days outside the given range may be missing.
    """

    def mask_days_before(day: Column) -> Column:
        num_days = F.least(
            F.greatest(F.datediff(day, "month"), F.lit(0)), F.day(F.last_day("month"))
        )
        return F.call_function("shiftleft", F.lit(1).cast("long"), num_days) - 1

    start = F.col("transaction_date")
    expiry = F.col("membership_expire_date")
    months = explode_months(
        month_index(start), month_index(expiry - 1), within=(first_day, last_day)
    )
    newer_plans_window = (
        Window.partitionBy("msno", "month")
        .orderBy(start.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newer_plans_mask = F.coalesce(
        F.bit_or("paid_days").over(newer_plans_window), F.lit(0)
    )
    return (
        aggregate_billing_days(
            events.filter((start < expiry) & _overlaps_date_range(first_day, last_day))
        )
        .select("*", months)
        .withColumn("month", month_start("month_index"))
        .withColumn("paid_days", mask_days_before(expiry) - mask_days_before(start))
        .withColumn(
            "days", F.col("paid_days").bitwiseAND(F.bitwise_not(newer_plans_mask))
        )
        .select("msno", "month", "monthly_value", "days")
    )
