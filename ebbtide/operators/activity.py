"""Operational views of billing activity: daily totals, subscription status and cancellation alerts.

Duplicates and arrival order do not affect the per-customer aggregates, so they also work on streams.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide import defaults
from ebbtide.operators.features import last_transaction
from ebbtide.operators.frames import sum_or_zero


def daily_billing(transactions: DataFrame) -> DataFrame:
    """Aggregate events, customers, payments, cancellations, auto-renewals and free plans by day."""
    return (
        transactions.filter("transaction_date IS NOT NULL")
        .groupBy("transaction_date")
        .agg(
            F.count("*").alias("n_tx"),
            F.count_distinct("msno").alias("customers"),
            sum_or_zero("actual_amount_paid").alias("amount_paid"),
            F.count_if("is_cancel").alias("n_cancels"),
            F.count_if("is_auto_renew").alias("n_auto_renew"),
            F.count_if(F.col("actual_amount_paid") == 0).alias("n_promo_tx"),
        )
    )


def subscription_state(
    events: DataFrame,
    status_date: date = defaults.HISTORY_END,
    grace_days: int = defaults.GRACE_PERIOD_DAYS,
) -> DataFrame:
    """Return each customer's last transaction and subscription status as of ``status_date``."""
    days_since_expiry = F.datediff(F.lit(status_date), "last.membership_expire_date")
    status = (
        F.when(days_since_expiry < 0, "active")
        .when(days_since_expiry < grace_days, "grace")
        .when(days_since_expiry >= grace_days, "churned")
        .otherwise("unknown")
    )
    return (
        events.filter(F.col("transaction_date") <= status_date)
        .groupBy("msno")
        .agg(
            F.min("transaction_date").alias("first_date"),
            last_transaction().alias("last"),
        )
        .select(
            "msno",
            "first_date",
            F.col("last.transaction_date").alias("last_date"),
            "last.membership_expire_date",
            "last.is_auto_renew",
            "last.is_cancel",
            status.alias("status"),
        )
    )


def _collect_grace_period_purchases(events: DataFrame, grace_days: int) -> DataFrame:
    """Collect grace-period purchase dates into ``bought``, per customer and ``cancel_date``.

    Dates are grouped by customer and year to bound the group size. A purchase is also assigned to
    the previous year if it could fall within the grace period of a cancellation in that year.
    """
    transaction_date = F.col("transaction_date")
    cancel_date = F.col("cancel_date")
    lookback_start = F.when(F.col("is_cancel"), transaction_date).otherwise(
        transaction_date - grace_days
    )
    grace_period_purchases = F.filter(
        "purchase_days", lambda day: day.between(cancel_date, cancel_date + grace_days)
    )
    return (
        events.filter("transaction_date IS NOT NULL AND is_cancel IS NOT NULL")
        .withColumn(
            "year",
            F.explode(F.sequence(F.year(lookback_start), F.year(transaction_date))),
        )
        .groupBy("msno", "year")
        .agg(
            F.collect_set(F.when(F.col("is_cancel"), transaction_date)).alias(
                "cancel_days"
            ),
            F.collect_set(F.when(~F.col("is_cancel"), transaction_date)).alias(
                "purchase_days"
            ),
        )
        .withColumn("cancel_date", F.explode("cancel_days"))
        .select("msno", "cancel_date", grace_period_purchases.alias("bought"))
    )


def get_cancellations(
    events: DataFrame, grace_days: int = defaults.GRACE_PERIOD_DAYS
) -> DataFrame:
    """Return one row per customer and ``cancel_date``, with the first grace-period purchase date."""
    cancellations = _collect_grace_period_purchases(events, grace_days)
    return cancellations.select(
        "msno", "cancel_date", F.array_min("bought").alias("winback_date")
    )


def cancellation_alerts(
    cancellations: DataFrame,
    scores: DataFrame,
    min_score: int = defaults.HIGH_RISK_SCORE,
) -> DataFrame:
    """Join each cancellation to the customer's risk score, if scored by the cancellation date."""
    known_score = F.when(
        F.to_date("scored_at") <= F.col("cancel_date"), F.col("risk_score")
    )
    return cancellations.join(scores, "msno", "left").select(
        "msno",
        "cancel_date",
        known_score.alias("risk_score"),
        F.coalesce(known_score >= min_score, F.lit(False)).alias("high_risk"),
        "winback_date",
    )


def compute_winback_rates(
    events: DataFrame,
    grace_days: int = defaults.GRACE_PERIOD_DAYS,
    last_day: date = defaults.HISTORY_END,
) -> DataFrame:
    """Compute the grace-period win-back rate and average days to win-back per cancellation month.

    A same-day purchase may be the charge being cancelled, so it is counted separately and is not
    a win-back. Win-backs are measured only over ``complete_windows``, the cancellations whose
    grace period ends by ``last_day``. If there are none, the rate is null.
    """
    cancel_date = F.col("cancel_date")
    is_complete = cancel_date + grace_days <= last_day
    winback_date = F.when(
        is_complete, F.array_min(F.array_remove("bought", cancel_date))
    )
    return (
        _collect_grace_period_purchases(events, grace_days)
        .groupBy(F.trunc(cancel_date, "month").alias("cancel_month"))
        .agg(
            F.count("*").alias("cancellations"),
            F.count_if(F.array_contains("bought", cancel_date)).alias(
                "same_day_purchases"
            ),
            F.count_if(is_complete).alias("complete_windows"),
            F.count(winback_date).alias("won_back"),
            F.try_divide(F.count(winback_date), F.count_if(is_complete)).alias(
                "winback_rate"
            ),
            F.avg(F.datediff(winback_date, cancel_date)).alias("avg_days_to_winback"),
        )
    )
