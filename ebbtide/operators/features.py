"""Point-in-time customer features. Data dated after the cutoff is excluded to prevent leakage."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide import defaults
from ebbtide.functions.dates import date_literals
from ebbtide.operators.cleaning import get_churn_labels
from ebbtide.operators.frames import union_by_name
from ebbtide.schemas import FEATURE_COLUMNS

# Sort key that determines a customer's last transaction. Nulls sort first.
TRANSACTION_ORDER = (
    "transaction_date",
    "membership_expire_date",
    "is_cancel",
    "actual_amount_paid",
    "payment_plan_days",
    "payment_method_id",
    "is_auto_renew",
)

# Maps each cutoff to the churn label file for the following month.
CHURN_WINDOWS = {
    defaults.PREVIOUS_CUTOFF: defaults.PREVIOUS_LABEL_FILE,
    defaults.CUTOFF: defaults.LABEL_FILE,
}

_LAST_TRANSACTION_SQL = f"max(struct({', '.join(TRANSACTION_ORDER)}))"

_MONTHLY_VALUE_SQL = (
    f"double(actual_amount_paid) * {defaults.DAYS_PER_MONTH}"
    " / if(payment_plan_days > 0, payment_plan_days, NULL)"
)
_DISCOUNT_SQL = "bigint(plan_list_price) - actual_amount_paid"

# Features are derived from a per-account transaction summary. Each summary column has an aggregate
# expression and a merge expression for combining summaries. The two sets hold smallint codes, so a
# summary stays small regardless of how many events an account has.
_ARRAY_UNION_SQL = "array_distinct(flatten(collect_list({})))"
_SUMMARY_AGGREGATES = {
    "n_tx": ("count(*)", "sum({})"),
    "first_date": ("min(transaction_date)", "min({})"),
    "last_date": ("max(transaction_date)", "max({})"),
    "plan_days": ("sum(payment_plan_days)", "sum({})"),
    "n_plan_days": ("count(payment_plan_days)", "sum({})"),
    "total_paid": ("sum(actual_amount_paid)", "sum({})"),
    "n_paid": ("count(actual_amount_paid)", "sum({})"),
    "discounts": (f"sum({_DISCOUNT_SQL})", "sum({})"),
    "n_discounts": (f"count({_DISCOUNT_SQL})", "sum({})"),
    "monthly_values": (f"sum({_MONTHLY_VALUE_SQL})", "sum({})"),
    "n_monthly_values": (f"count({_MONTHLY_VALUE_SQL})", "sum({})"),
    "n_auto_renew": ("count_if(is_auto_renew)", "sum({})"),
    "n_cancels": ("count_if(is_cancel)", "sum({})"),
    "n_promo_tx": ("count_if(actual_amount_paid = 0)", "sum({})"),
    "plans": ("collect_set(payment_plan_days)", _ARRAY_UNION_SQL),
    "methods": ("collect_set(payment_method_id)", _ARRAY_UNION_SQL),
    "latest": (_LAST_TRANSACTION_SQL, "max({})"),
}
SUMMARY_COLUMNS = tuple(_SUMMARY_AGGREGATES)

BEHAVIOUR_FEATURES = {
    "n_tx": "n_tx",
    "tenure_days": "datediff(cutoff, first_date)",
    "recency_days": "datediff(cutoff, last_date)",
    "avg_plan_days": "try_divide(plan_days, n_plan_days)",
    "avg_paid": "try_divide(total_paid, n_paid)",
    "avg_discount": "try_divide(discounts, n_discounts)",
    "n_distinct_plans": "bigint(size(plans))",
    "n_payment_methods": "bigint(size(methods))",
    "auto_renew_share": "n_auto_renew / n_tx",
    "n_cancels": "n_cancels",
    "ever_cancelled": "int(n_cancels > 0)",
    "total_paid": "total_paid",
    "n_promo_tx": "n_promo_tx",
    "avg_monthly_value": "try_divide(monthly_values, n_monthly_values)",
}

LAST_TRANSACTION_FEATURES = {
    "last_plan_days": "latest.payment_plan_days",
    "last_paid": "latest.actual_amount_paid",
    "last_auto_renew": "int(latest.is_auto_renew)",
    "last_is_cancel": "int(latest.is_cancel)",
    "last_payment_method": "latest.payment_method_id",
    "days_to_expiry": "datediff(latest.membership_expire_date, cutoff)",
}


def last_transaction() -> Column:
    """Return an aggregate for the group's last transaction, as a ``TRANSACTION_ORDER`` struct."""
    return F.expr(_LAST_TRANSACTION_SQL)


def _summarize_history(history: DataFrame) -> DataFrame:
    agg_exprs = [
        F.expr(f"{agg_sql} AS {name}")
        for name, (agg_sql, _) in _SUMMARY_AGGREGATES.items()
    ]
    return history.groupBy("msno").agg(*agg_exprs)


def _summary_as_of(cutoff: date) -> Column:
    """Return an aggregate struct of the ``cutoff`` and the transaction summary as of that date."""
    cutoff_filter = f"FILTER (WHERE transaction_date <= {date_literals([cutoff])})"
    agg_exprs = [
        F.expr(f"{agg_sql} {cutoff_filter} AS {name}")
        for name, (agg_sql, _) in _SUMMARY_AGGREGATES.items()
    ]
    return F.struct(F.lit(cutoff).alias("cutoff"), *agg_exprs)


def build_billing_summaries(
    transactions: DataFrame, cutoff: date = defaults.CUTOFF
) -> DataFrame:
    """Compute the ``SUMMARY_COLUMNS`` for every account billed on or before the cutoff."""
    return _summarize_history(transactions.filter(F.col("transaction_date") <= cutoff))


def merge_summaries(
    existing_summaries: DataFrame, new_summaries: DataFrame
) -> DataFrame:
    """Merge the ``build_billing_summaries`` results of two disjoint sets of events."""
    agg_exprs = [
        F.expr(f"{merge_sql.format(name)} AS {name}")
        for name, (_, merge_sql) in _SUMMARY_AGGREGATES.items()
    ]
    return existing_summaries.unionByName(new_summaries).groupBy("msno").agg(*agg_exprs)


def _to_select_exprs(features: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in features.items()]


def _compute_features_at_cutoff(
    transactions: DataFrame, cutoff: date, features: Mapping[str, str]
) -> DataFrame:
    summaries = build_billing_summaries(transactions, cutoff).withColumn(
        "cutoff", F.lit(cutoff)
    )
    return summaries.selectExpr("msno", *_to_select_exprs(features))


def _compute_features_at_cutoffs(
    transactions: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    features = BEHAVIOUR_FEATURES | LAST_TRANSACTION_FEATURES
    if len(cutoffs) == 1:
        # The result stays partitioned by account, so downstream joins do not reshuffle it.
        (cutoff,) = cutoffs
        return _compute_features_at_cutoff(transactions, cutoff, features).withColumn(
            "cutoff", F.lit(cutoff)
        )
    # Sort each event once and shuffle each account as one row, regardless of the number of cutoffs.
    return (
        transactions.filter(F.col("transaction_date") <= max(cutoffs))
        .groupBy("msno")
        .agg(F.array(*map(_summary_as_of, sorted(set(cutoffs)))).alias("summaries"))
        .select("msno", F.inline("summaries"))
        .filter("n_tx > 0")
        .selectExpr("msno", "cutoff", *_to_select_exprs(features))
    )


def _with_profile(history: DataFrame, profiles: DataFrame) -> DataFrame:
    return (
        history.join(profiles, "msno", "left")
        .withColumn("account_age_days", F.datediff("cutoff", "registration_date"))
        .drop("registration_date")
    )


def build_behaviour_features(
    transactions: DataFrame, cutoff: date = defaults.CUTOFF
) -> DataFrame:
    """Build the 14 billing history features for each customer, including flagged events."""
    return _compute_features_at_cutoff(transactions, cutoff, BEHAVIOUR_FEATURES)


def build_last_transaction_features(
    transactions: DataFrame, cutoff: date = defaults.CUTOFF
) -> DataFrame:
    """Build each customer's latest plan, payment and expiry features. Duplicates have no effect."""
    return _compute_features_at_cutoff(transactions, cutoff, LAST_TRANSACTION_FEATURES)


def build_model_inputs(
    profiles: DataFrame, transactions: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Build model inputs per billed account and ``cutoff`` in one pass over the transactions.

    Other columns of ``profiles``, such as a label, are kept.
    """
    return _with_profile(_compute_features_at_cutoffs(transactions, cutoffs), profiles)


def customer_features(
    customers: DataFrame, transactions: DataFrame, cutoff: date = defaults.CUTOFF
) -> DataFrame:
    """Return the id, label and 25 model inputs of every customer billed on or before the cutoff."""
    return build_model_inputs(customers, transactions, [cutoff]).select(
        *FEATURE_COLUMNS
    )


def build_features_with_summary(
    customers: DataFrame, summaries: DataFrame, cutoff: date = defaults.CUTOFF
) -> DataFrame:
    """Derive customer features from billing summaries, keeping each as a ``summary`` struct."""
    features = summaries.withColumn("cutoff", F.lit(cutoff)).selectExpr(
        "msno",
        "cutoff",
        *_to_select_exprs(BEHAVIOUR_FEATURES | LAST_TRANSACTION_FEATURES),
        f"struct({', '.join(SUMMARY_COLUMNS)}) AS summary",
    )
    return _with_profile(features, customers).select(*FEATURE_COLUMNS, "summary")


def window_features(
    profiles: DataFrame,
    raw_train: DataFrame,
    transactions: DataFrame,
    windows: Mapping[date, str] = CHURN_WINDOWS,
) -> DataFrame:
    """Build labeled features for each churn window, as of the day before the window starts."""
    labels = union_by_name(
        get_churn_labels(raw_train, label_file).withColumn(
            "label_cutoff", F.lit(cutoff)
        )
        for cutoff, label_file in windows.items()
    )
    # Direct equality would make the cutoff a join key and reshuffle the features for each join.
    is_same_window = F.datediff("cutoff", "label_cutoff") == 0
    labeled_features = (
        _compute_features_at_cutoffs(transactions, list(windows))
        .join(labels, "msno")
        .filter(is_same_window)
    )
    window_start = F.date_add("cutoff", 1).alias("churn_window")
    return _with_profile(labeled_features, profiles).select(
        window_start, *FEATURE_COLUMNS
    )


def summarize_features(features: DataFrame) -> DataFrame:
    """Count the rows, labeled rows and columns of a feature table."""
    return features.selectExpr(
        "count(*) AS row_count",
        "count(is_churn) AS labeled_rows",
        f"{len(features.columns)} AS column_count",
    )


def get_preferred_payment_method(
    transactions: DataFrame, cutoff: date = defaults.CUTOFF
) -> DataFrame:
    """Return each customer's most used payment method and its share, breaking ties by lowest id."""
    method_id = F.col("payment_method_id")
    sort_key = F.when(
        method_id.isNotNull(), F.struct(-F.col("uses"), method_id, F.col("uses"))
    )
    return (
        transactions.filter(F.col("transaction_date") <= cutoff)
        .groupBy("msno", method_id)
        .agg(F.count("*").alias("uses"))
        .groupBy("msno")
        .agg(F.min(sort_key).alias("preferred"), F.sum("uses").alias("n_tx"))
        .selectExpr(
            "msno",
            "preferred.payment_method_id",
            "coalesce(preferred.uses, 0) AS method_tx",
            "coalesce(preferred.uses, 0) / n_tx AS method_share",
        )
    )
