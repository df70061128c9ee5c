"""Measure drift in the model's numeric features between two dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.rounding import round_float_noise
from ebbtide.operators.frames import (
    explode_named_values,
    create_values_df,
    union_by_name,
)
from ebbtide.operators.ordering import with_running_totals
from ebbtide.schemas import NUMERIC_INPUTS


def compute_feature_drift(
    features: DataFrame,
    before: date,
    after: date,
    feature_names: Sequence[str] = NUMERIC_INPUTS,
) -> DataFrame:
    """Compare each feature's null rate, mean and distribution between two ``cutoff`` dates.

    ``max_cdf_gap`` is the exact Kolmogorov-Smirnov statistic, computed on values rounded to six
    decimals so that floating-point noise does not break ties.
    """
    periods = {"before": before, "after": after}
    numeric_cols = {name: F.col(name).cast("double") for name in feature_names}
    value = F.col("value")
    histogram = (
        features.select(
            "cutoff", explode_named_values(numeric_cols, "feature_name", "value")
        )
        .groupBy("feature_name", round_float_noise(value).alias("step"))
        .agg(
            *[
                F.count_if(F.col("cutoff") == cutoff).alias(period)
                for period, cutoff in periods.items()
            ],
            *[
                F.sum(F.when(F.col("cutoff") == cutoff, value)).alias(f"sum_{period}")
                for period, cutoff in periods.items()
            ],
        )
    )
    non_null_counts = {
        period: F.expr(f"if(step IS NULL, 0, `{period}`)") for period in periods
    }
    cumulative = with_running_totals(
        histogram, non_null_counts, order_by=["step"], by=["feature_name"]
    )

    def null_rate(period: str) -> Column:
        return F.try_divide(
            F.sum(period) - F.sum(non_null_counts[period]), F.sum(period)
        )

    def mean(period: str) -> Column:
        return F.try_divide(F.sum(f"sum_{period}"), F.sum(non_null_counts[period]))

    def cdf(period: str) -> Column:
        return F.try_divide(f"running_{period}", f"total_{period}")

    return (
        union_by_name(
            [
                cumulative,
                create_values_df(features.sparkSession, "feature_name", feature_names),
            ]
        )
        .groupBy("feature_name")
        .agg(
            *[null_rate(period).alias(f"null_share_{period}") for period in periods],
            *[mean(period).alias(f"mean_{period}") for period in periods],
            F.max(F.abs(cdf("before") - cdf("after"))).alias("max_cdf_gap"),
        )
    )
