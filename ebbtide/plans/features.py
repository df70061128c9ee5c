"""Queries for the feature table, its feature groups and preprocessing for model training."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbtide.defaults import CUTOFF, HISTORY_END, PREVIOUS_CUTOFF
from ebbtide.jobs.derived import update_features
from ebbtide.ml import drift, encoding, leakage, split
from ebbtide.operators import features, sketches
from ebbtide.plans.lineage import Lineage
from ebbtide.schemas import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from ebbtide.session import checkpoint


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the label and 25 features for each customer billed up to the cutoff."""
    data = Lineage(spark, data_dir)
    warehouse = data.warehouse(customers=data.accounts, transactions=data.history)
    update_features(warehouse, rebuild=True)
    return warehouse.read("customer_features")


def billing_behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 14 features from each customer's billing history up to the cutoff."""
    return features.build_behaviour_features(Lineage(spark, data_dir).history)


def last_transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest plan, latest payment and days to expiry as of the cutoff."""
    return features.build_last_transaction_features(
        Lineage(spark, data_dir).event_history
    )


def preferred_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequent payment method up to the cutoff."""
    return features.get_preferred_payment_method(Lineage(spark, data_dir).history)


def two_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labeled features for both churn windows, each as of its own cutoff."""
    return Lineage(spark, data_dir).window_features


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labeled customers into training, calibration and test sets, with training weights."""
    data = Lineage(spark, data_dir)
    return split.stratified_split(
        checkpoint(data.feature_ids.join(data.labels, "msno"))
    )


def median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric features for all customers using the labeled customers' medians."""
    features_df = checkpoint(
        Lineage(spark, data_dir).features.drop(*CATEGORICAL_INPUTS)
    )
    return encoding.impute_medians(
        features_df, encoding.learn_medians(features_df.filter("is_churn IS NOT NULL"))
    )


def category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map all customers' categorical features to one-hot indices fitted on labeled customers."""
    features_df = checkpoint(Lineage(spark, data_dir).features.drop(*NUMERIC_INPUTS))
    return encoding.encode_levels(
        features_df, encoding.learn_levels(features_df.filter("is_churn IS NOT NULL"))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric feature's distribution drift over the month before the cutoff."""
    data = Lineage(spark, data_dir)
    model_inputs = features.build_model_inputs(
        data.profiles, data.history_by_plan, [PREVIOUS_CUTOFF, CUTOFF]
    )
    return drift.compute_feature_drift(model_inputs, PREVIOUS_CUTOFF, CUTOFF)


def feature_leakage_screen(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = (CUTOFF, HISTORY_END)
) -> DataFrame:
    """Compare each feature's univariate predictive power at cutoff and after the churn window."""
    data = Lineage(spark, data_dir)
    model_inputs = features.build_model_inputs(
        data.profiles, data.transactions_by_plan, cutoffs
    )
    return leakage.detect_leakage(
        checkpoint(model_inputs.join(data.labels, "msno")), cutoffs
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven approximate percentiles for each numeric feature."""
    return sketches.approx_quantiles(Lineage(spark, data_dir).features, NUMERIC_INPUTS)
