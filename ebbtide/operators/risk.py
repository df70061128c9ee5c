"""Reports and outreach lists built on churn scores."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide import defaults
from ebbtide.functions.rounding import rounded_percent, integer_divide
from ebbtide.functions.scores import (
    band_max_score,
    band_min_score,
    risk_band,
    risk_score,
)
from ebbtide.operators.frames import sum_or_zero
from ebbtide.operators.ordering import with_rank

TOP_RISK_LIMIT = 200
PAGE_SIZE = 50
MAX_PAGE_SIZE = 500


def risk_sort_order() -> list[Column]:
    """Return the sort order for risk lists. Probabilities often tie, so the id is a tiebreaker."""
    return [F.desc("risk_score"), F.desc("churn_prob"), F.asc("msno")]


def expected_loss() -> Column:
    """Return a customer's expected monthly revenue loss from churn."""
    return F.col("monthly_value").cast("double") * F.col("churn_prob")


def assign_score_bands(probabilities: DataFrame) -> DataFrame:
    """Map each ``churn_prob`` to a risk score and band, dropping nulls and values outside 0..1."""
    score = risk_score(F.col("churn_prob"))
    return (
        probabilities.filter(F.col("churn_prob").between(0, 1))
        .select("msno", "churn_prob", score.alias("risk_score"), "scored_at")
        .withColumn("band", risk_band(F.col("risk_score")))
        .withColumns(
            {
                "score_lo": band_min_score(F.col("band")),
                "score_hi": band_max_score(F.col("band")),
            }
        )
    )


def compute_risk_distribution(scores: DataFrame) -> DataFrame:
    """Compute each band's count, mean probability and share of scored customers, active or not."""
    total_customers = F.sum("customers").over(Window.partitionBy())
    return (
        scores.groupBy("band", "score_lo", "score_hi")
        .agg(
            F.count("*").alias("customers"),
            F.round(F.avg("churn_prob"), 4).alias("avg_churn_prob"),
        )
        .withColumn("pct_of_base", rounded_percent(F.col("customers"), total_customers))
    )


def _band_aggregates() -> list[Column]:
    return [
        F.count("*").alias("scored"),
        F.min("risk_score").alias("min_score"),
        F.max("risk_score").alias("max_score"),
    ]


def summarize_bands(scores: DataFrame) -> DataFrame:
    """Return the row count and the minimum and maximum score of each band."""
    return scores.groupBy("band").agg(*_band_aggregates())


def compute_calibration_by_band(labeled_scores: DataFrame) -> DataFrame:
    """Compare observed churn with mean probability per band. ``is_churn`` is null if unlabeled."""
    labeled_prob = F.when(F.col("is_churn").isNotNull(), F.col("churn_prob"))
    return labeled_scores.groupBy(risk_band(F.col("risk_score")).alias("band")).agg(
        *_band_aggregates(),
        F.count("is_churn").alias("labeled"),
        F.count_if("is_churn").alias("churned"),
        F.try_divide(F.count_if("is_churn"), F.count("is_churn")).alias(
            "observed_churn_rate"
        ),
        F.avg(labeled_prob).alias("avg_labeled_prob"),
    )


def compute_revenue_at_risk(
    scores: DataFrame, active_subscriptions: DataFrame
) -> DataFrame:
    """Compute the MRR and expected revenue loss of the active customers in each band."""
    return (
        active_subscriptions.join(scores, "msno")
        .groupBy("band", "score_lo")
        .agg(
            F.count("*").alias("active_customers"),
            F.round(F.sum("monthly_value")).cast("double").alias("mrr_in_band"),
            F.round(F.sum(expected_loss())).alias("expected_monthly_revenue_at_risk"),
        )
    )


def get_top_risk_customers(
    scores: DataFrame, features: DataFrame, limit: int = TOP_RISK_LIMIT
) -> DataFrame:
    """Return the ``limit`` highest-risk customers with the features needed for outreach."""
    feature_columns = (
        "city",
        "gender",
        "days_to_expiry",
        "tenure_days",
        "auto_renew_share",
        "total_paid",
    )
    return (
        scores.join(features, "msno")
        .select("msno", "risk_score", "churn_prob", *feature_columns)
        .orderBy(*risk_sort_order())
        .limit(limit)
    )


def high_risk_page(
    scores: DataFrame,
    features: DataFrame,
    min_score: int = defaults.HIGH_RISK_SCORE,
    limit: int = PAGE_SIZE,
    offset: int = 0,
    max_top_rows: int = 100_000,
) -> DataFrame:
    """Return one page of customers scoring at least ``min_score``, highest risk first.

    A top-k sort collects all ``offset + limit`` rows in a single task, so pages that end beyond
    ``max_top_rows`` use a distributed ranking instead.
    """
    if not 1 <= min_score <= 100:
        raise ValueError(f"min_score must lie in 1..100, not {min_score}")
    if not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(f"limit must lie in 1..{MAX_PAGE_SIZE}, not {limit}")
    if offset < 0:
        raise ValueError(f"offset must not be negative, but is {offset}")
    feature_columns = (
        "gender",
        "city",
        "days_to_expiry",
        "auto_renew_share",
        "is_churn AS actual_is_churn",
    )
    high_risk_customers = (
        scores.filter(F.col("risk_score") >= min_score)
        .join(features, "msno")
        .selectExpr("msno", "risk_score", "churn_prob", *feature_columns)
    )
    if offset + limit <= max_top_rows:
        return (
            high_risk_customers.orderBy(*risk_sort_order()).offset(offset).limit(limit)
        )
    return (
        with_rank(high_risk_customers, risk_sort_order())
        .filter(F.col("rank").between(offset + 1, offset + limit))
        .orderBy("rank")
        .select(*high_risk_customers.columns)
    )


def get_customer_profiles(
    features: DataFrame, scores: DataFrame, msno: str | None = None
) -> DataFrame:
    """Return customer profiles and scores, optionally for one ``msno``. Empty for an unknown id."""
    if msno is not None:
        features = features.filter(F.col("msno") == msno)
    return features.join(scores, "msno", "left").selectExpr(
        "msno",
        "risk_score",
        "churn_prob",
        "scored_at",
        "is_churn AS actual_is_churn",
        "gender",
        "bd_clean",
        "city",
        "registered_via",
        "account_age_days",
        "n_tx",
        "tenure_days",
        "recency_days",
        "auto_renew_share",
        "n_cancels",
        "total_paid",
        "avg_monthly_value",
        "days_to_expiry",
    )


def compute_decile_gains(
    scores: DataFrame, active_subscriptions: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute active customers' cumulative share of revenue at risk and churn by risk decile."""

    def cumulative_share(name: str) -> Column:
        running_total = F.sum(name).over(Window.orderBy("decile"))
        return F.try_divide(running_total, F.sum(name).over(Window.partitionBy()))

    customers = (
        active_subscriptions.join(scores, "msno")
        .join(labels, "msno", "left")
        .select("msno", "churn_prob", "monthly_value", "is_churn")
    )
    decile = integer_divide(10 * (F.col("rank") - 1), F.col("group_size")) + 1
    return (
        with_rank(customers, [F.desc("churn_prob"), "msno"])
        .groupBy(decile.cast("int").alias("decile"))
        .agg(
            F.count("*").alias("customers"),
            F.min("churn_prob").alias("min_churn_prob"),
            sum_or_zero("monthly_value").cast("double").alias("mrr"),
            sum_or_zero(expected_loss()).alias("monthly_at_risk"),
            F.count_if("is_churn").alias("churned"),
        )
        .withColumns(
            {
                "cumulative_risk_share": cumulative_share("monthly_at_risk"),
                "cumulative_churn_share": cumulative_share("churned"),
            }
        )
    )


def build_outreach_queue(
    scores: DataFrame,
    active_subscriptions: DataFrame,
    features: DataFrame,
    cutoff: date = defaults.CUTOFF,
) -> DataFrame:
    """Rank customers expiring in the month after ``cutoff`` by expected loss within each city.

    The only features required are ``city`` and ``last_auto_renew``.
    """
    next_month = F.trunc(F.add_months(F.lit(cutoff), 1), "month")
    expires_next_month = F.trunc("membership_expire_date", "month") == next_month
    detail_columns = ("risk_score", "monthly_value", "membership_expire_date")
    queue = (
        active_subscriptions.filter(
            expires_next_month & F.col("monthly_value").isNotNull()
        )
        .join(scores, "msno")
        .join(features, "msno")
        .select(
            "msno",
            "city",
            *detail_columns,
            expected_loss().alias("expected_loss"),
            F.col("last_auto_renew").eqNullSafe(0).alias("offer_auto_renew"),
        )
    )
    return (
        with_rank(queue, [F.desc("expected_loss"), "msno"], by=["city"])
        .withColumnRenamed("rank", "city_rank")
        .select(
            "msno",
            "city",
            "city_rank",
            *detail_columns,
            "expected_loss",
            "offer_auto_renew",
        )
    )


def compare_scores(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Compare current and previous scores. ``previous_score`` is null for new customers."""
    previous_scores = previous.selectExpr("msno", "risk_score AS previous_score")
    return current.join(previous_scores, "msno", "left").selectExpr(
        "msno",
        "previous_score IS NULL AS is_new",
        "churn_prob",
        "risk_score",
        "previous_score",
        "int(risk_score - previous_score) AS score_change",
    )
