"""Churn and unit economics by customer segment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.rounding import rounded_percent
from ebbtide.operators.frames import explode_named_values
from ebbtide.operators.revenue import METRIC_COLUMNS, churn_rate, with_unit_economics
from ebbtide.operators.risk import expected_loss


def with_segments(
    features: DataFrame,
    min_auto_renew_share: float = 0.5,
    max_monthly_days: int = 31,
    max_quarterly_days: int = 100,
) -> DataFrame:
    """Explode each feature row into five rows, one per ``segment_type``, with its ``segment``."""
    plan_days = F.col("avg_plan_days")
    is_mostly_auto_renew = F.col("auto_renew_share") >= min_auto_renew_share
    # The segment names are displayed as labels in the dashboard.
    segments = {
        "city": F.col("city").cast("string"),
        "registered_via": F.col("registered_via").cast("string"),
        "gender": F.coalesce("gender", F.lit("unknown")),
        "auto_renew": F.when(is_mostly_auto_renew, "mostly auto-renew").otherwise(
            "mostly manual"
        ),
        "plan_length": (
            F.when(plan_days <= max_monthly_days, "1-monthly")
            .when(plan_days <= max_quarterly_days, "2-quarterly")
            .otherwise("3-long-term")
        ),
    }
    return features.select(
        "*", explode_named_values(segments, "segment_type", "segment")
    )


def churn_by_segment(features: DataFrame) -> DataFrame:
    """Compute the observed churn rate of the labeled customers in each segment."""
    return (
        with_segments(features.filter("is_churn IS NOT NULL"))
        .groupBy("segment_type", "segment")
        .agg(F.count("*").alias("labeled"), F.count_if("is_churn").alias("churned"))
        .withColumn("churn_pct", rounded_percent(F.col("churned"), F.col("labeled")))
    )


def compute_segment_economics(
    features: DataFrame, active_subscriptions: DataFrame, scores: DataFrame
) -> DataFrame:
    """Compute the business metrics and monthly revenue at risk for each segment."""
    customers = features.join(
        active_subscriptions.select(
            "msno", "monthly_value", F.lit(True).alias("is_active")
        ),
        "msno",
        "left",
    ).join(scores.select("msno", "churn_prob"), "msno", "left")
    return (
        with_segments(customers)
        .groupBy("segment_type", "segment")
        .agg(
            F.count("*").alias("customers"),
            F.count("is_active").alias("active_customers"),
            F.count("monthly_value").alias("known_values"),
            F.sum("monthly_value").alias("total_value"),
            churn_rate(),
            F.sum(expected_loss()).alias("monthly_at_risk"),
        )
        .transform(with_unit_economics)
        .select(
            "segment_type", "segment", "customers", *METRIC_COLUMNS, "monthly_at_risk"
        )
    )
