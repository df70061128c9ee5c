"""Detect target leakage, such as features computed after the churn window."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.dates import explode_dates
from ebbtide.functions.rounding import round_float_noise
from ebbtide.ml.evaluation import count_by_probability, compute_metrics_from_counts
from ebbtide.operators.frames import (
    explode_named_values,
    create_values_df,
    union_by_name,
)
from ebbtide.schemas import CATEGORICAL_INPUTS, MODEL_INPUTS, NUMERIC_INPUTS

LEAKAGE_AUC_THRESHOLD = 0.85

_FEATURE_KEYS = ["cutoff", "feature_name"]


def detect_leakage(
    labeled: DataFrame,
    cutoffs: Sequence[date],
    auc_threshold: float = LEAKAGE_AUC_THRESHOLD,
) -> DataFrame:
    """Compute each feature's univariate ROC AUC per cutoff from materialized labeled rows.

    Numeric features are scored by their value, excluding nulls. Categorical features are scored by
    the churn rate of each level. A feature is ``suspect`` if AUC or 1 - AUC exceeds the threshold.
    """
    numeric_cols = {name: F.col(name).cast("double") for name in NUMERIC_INPUTS}
    numeric_counts = count_by_probability(
        labeled.select(
            "cutoff",
            "is_churn",
            explode_named_values(numeric_cols, "feature_name", "value"),
        )
        .filter("value IS NOT NULL")
        .withColumn("churn_prob", round_float_noise(F.col("value"))),
        _FEATURE_KEYS,
    )
    categorical_cols = {name: F.col(name).cast("string") for name in CATEGORICAL_INPUTS}
    categorical_counts = (
        labeled.select(
            "cutoff",
            "is_churn",
            explode_named_values(categorical_cols, "feature_name", "level"),
        )
        .groupBy(*_FEATURE_KEYS, "level")
        .agg(F.count_if("is_churn").alias("churned"), F.count("*").alias("customers"))
        .groupBy(*_FEATURE_KEYS, F.expr("churned / customers AS churn_prob"))
        .agg(
            F.expr("sum(churned) AS positives"),
            F.expr("sum(customers - churned) AS negatives"),
        )
    )
    all_features = create_values_df(labeled.sparkSession, "feature_name", MODEL_INPUTS)
    return (
        all_features.withColumn("cutoff", explode_dates(cutoffs))
        .join(
            compute_metrics_from_counts(
                union_by_name([numeric_counts, categorical_counts]), _FEATURE_KEYS
            ),
            _FEATURE_KEYS,
            "left",
        )
        .selectExpr(
            "cutoff AS cutoff_date",
            "feature_name",
            "coalesce(pairs, 0) AS n_rows",
            "coalesce(positives, 0) AS positives",
            "roc_auc",
            f"(greatest(roc_auc, 1 - roc_auc) > {float(auc_threshold)}D) IS TRUE AS suspect",
        )
    )
