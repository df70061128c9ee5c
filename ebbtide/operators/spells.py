"""Subscription spells (continuous periods of membership) and their survival analysis."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide import defaults
from ebbtide.operators.subscriptions import (
    aggregate_billing_days,
    build_coverage_timeline,
)


def build_subscription_spells(
    events: DataFrame, grace_days: int = defaults.GRACE_PERIOD_DAYS
) -> DataFrame:
    """Sessionize each customer's coverage into numbered spells at gaps over ``grace_days``."""
    customer_window = Window.partitionBy("msno").orderBy("start_d")
    gap_days = F.datediff("start_d", F.lag("end_d").over(customer_window))
    return (
        build_coverage_timeline(aggregate_billing_days(events))
        .withColumn("gap_days", F.when(gap_days > grace_days, gap_days))
        .withColumn(
            "spell_no", (F.count("gap_days").over(customer_window) + 1).cast("int")
        )
        .groupBy("msno", "spell_no")
        .agg(
            F.min("start_d").alias("spell_start"),
            F.max("end_d").alias("spell_end"),
            F.sum("n_events").alias("n_intervals"),
            F.max("gap_days").alias("gap_days"),
        )
    )


def compute_survival_curve(
    spells: DataFrame,
    observed_until: date = defaults.HISTORY_END,
    grace_days: int = defaults.GRACE_PERIOD_DAYS,
) -> DataFrame:
    """Compute separate Kaplan-Meier curves for first and returning spells.

    A spell counts as lost once its grace period has expired; until then it is censored.
    """
    is_lost = F.date_add("spell_end", grace_days) <= observed_until
    duration = F.datediff(F.least("spell_end", F.lit(observed_until)), "spell_start")
    spell_kind = F.when(F.col("spell_no") == 1, "first").otherwise("returning")
    descending_window = Window.partitionBy("spell_kind").orderBy(
        F.desc("duration_days")
    )
    ascending_window = Window.partitionBy("spell_kind").orderBy("duration_days")
    at_risk = F.sum(F.col("lost") + F.col("censored")).over(descending_window)
    survival = F.product(1 - F.col("lost") / F.col("at_risk")).over(ascending_window)
    return (
        spells.filter(F.col("spell_start") <= observed_until)
        .groupBy(spell_kind.alias("spell_kind"), duration.alias("duration_days"))
        .agg(F.count_if(is_lost).alias("lost"), F.count_if(~is_lost).alias("censored"))
        .select(
            "spell_kind", "duration_days", at_risk.alias("at_risk"), "lost", "censored"
        )
        .withColumn("survival", survival)
    )
