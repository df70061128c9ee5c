"""Detect anomalous days that may indicate billing system faults rather than customer behaviour."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.operators.frames import explode_named_values

SIGNALS = {
    "zero_day": "NOT plan_days_valid",
    "bad_expiry": "NOT expire_date_valid",
    "free": "actual_amount_paid = 0",
    "cancel": "is_cancel",
}


def detect_anomalous_days(
    transactions: DataFrame, min_marked: int = 10, factor: float = 3
) -> DataFrame:
    """Count the matching events per signal and billing day, and flag anomalous days.

    A day is anomalous if it has at least ``min_marked`` matching events and their share exceeds
    ``factor`` times the share over the full history. Consecutive anomalous days form one incident.
    The window functions run over daily aggregates.
    """
    signal_window = Window.partitionBy("signal_name")
    total_tx, total_marked = (
        F.sum(name).over(signal_window) for name in ("n_tx", "n_marked")
    )
    exact_factor = Fraction(str(factor))
    observed = (
        F.col("n_marked").cast("decimal(38,0)") * total_tx * exact_factor.denominator
    )
    threshold = (
        F.col("n_tx").cast("decimal(38,0)") * total_marked * exact_factor.numerator
    )

    day = F.col("transaction_date")
    is_abnormal = F.col("is_abnormal")
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    island_key = day - F.row_number().over(
        Window.partitionBy("signal_name", is_abnormal).orderBy(day)
    )
    incident_window = Window.partitionBy("signal_name", is_abnormal, "run")
    signal_counts = {name: F.col(name) for name in SIGNALS}
    return (
        transactions.filter(day.isNotNull())
        .groupBy(day)
        .agg(
            F.count("*").alias("n_tx"),
            *[
                F.count_if(F.expr(predicate)).alias(name)
                for name, predicate in SIGNALS.items()
            ],
        )
        .select(
            explode_named_values(signal_counts, "signal_name", "n_marked"), day, "n_tx"
        )
        .select(
            "signal_name",
            day,
            "n_tx",
            "n_marked",
            (total_marked / total_tx).alias("usual_share"),
            ((F.col("n_marked") >= min_marked) & (observed > threshold)).alias(
                "is_abnormal"
            ),
        )
        .withColumn("run", island_key)
        .withColumn(
            "incident_start", F.when(is_abnormal, F.min(day).over(incident_window))
        )
        .withColumn(
            "incident_end", F.when(is_abnormal, F.max(day).over(incident_window))
        )
        .drop("run")
    )
