"""Risk reports and outreach lists built from the churn probabilities in ``prior_scores``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.jobs import serving
from ebbtide.operators import features, risk
from ebbtide.plans.lineage import Lineage
from ebbtide.session import checkpoint


def _load_top_risk_lineage(spark: SparkSession, data_dir: str, top_n: int) -> Lineage:
    """Filter inputs to the ``top_n`` highest-risk customers so only their features are computed."""
    data = Lineage(spark, data_dir)
    top_scores = (
        data.scores.join(data.feature_ids, "msno")
        .orderBy(*risk.risk_sort_order())
        .limit(top_n)
    )
    return Lineage(
        spark,
        data_dir,
        only_accounts=F.broadcast(checkpoint(top_scores.select("msno"))),
    )


def risk_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each valid churn probability to a 1-100 risk score and a ten-point band."""
    return Lineage(spark, data_dir).scores


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of scored accounts across score bands."""
    return risk.compute_risk_distribution(Lineage(spark, data_dir).scores)


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active customers' MRR and its expected loss to churn for each score band."""
    data = Lineage(spark, data_dir)
    return risk.compute_revenue_at_risk(data.scores, data.active)


def high_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 highest-risk customers for outreach."""
    data = _load_top_risk_lineage(spark, data_dir, risk.TOP_RISK_LIMIT)
    return risk.get_top_risk_customers(data.scores, data.features)


def high_risk_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of customers with a risk score of at least 80."""
    data = _load_top_risk_lineage(spark, data_dir, risk.PAGE_SIZE)
    warehouse = data.warehouse(
        customer_features=data.features, customer_risk_scores=data.prior_scores
    )
    return serving.get_high_risk_page(warehouse).rows


def customer_risk_profiles(
    spark: SparkSession, data_dir: str, msno: str | None = None
) -> DataFrame:
    """Return each customer's profile and risk score, optionally filtered to a single ``msno``."""
    data = Lineage(spark, data_dir)
    return risk.get_customer_profiles(data.features, data.scores, msno)


def risk_decile_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue at risk and actual churn captured by active customers' top risk deciles."""
    data = Lineage(spark, data_dir)
    return risk.compute_decile_gains(data.scores, data.active, data.labels)


def retention_outreach_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's customers whose membership expires next month by highest revenue at risk."""
    data = Lineage(spark, data_dir)
    last_tx_features = features.build_last_transaction_features(data.event_history)
    customer_details = last_tx_features.join(data.profiles, "msno", "left")
    return risk.build_outreach_queue(data.scores, data.active, customer_details)
