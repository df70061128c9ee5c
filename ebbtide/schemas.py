"""Column names and schemas for the library's input and output tables."""

SOURCE_FILE = "_source_file"

# The columns of the source CSV files, in file order.
MEMBER_FIELDS = (
    "msno",
    "city",
    "bd",
    "gender",
    "registered_via",
    "registration_init_time",
)
TRANSACTION_FIELDS = (
    "msno",
    "payment_method_id",
    "payment_plan_days",
    "plan_list_price",
    "actual_amount_paid",
    "is_auto_renew",
    "transaction_date",
    "membership_expire_date",
    "is_cancel",
)
LABEL_FIELDS = ("msno", "is_churn")

# Required header for each feed kind. A delivered file's kind is derived from its file name.
FEED_FIELDS = {"transactions": TRANSACTION_FIELDS, "members": MEMBER_FIELDS}


def _build_staging_schema(fields: tuple[str, ...]) -> str:
    return ", ".join(f"{name} string" for name in (*fields, SOURCE_FILE))


INPUT_SCHEMAS = {
    "raw_members": _build_staging_schema(MEMBER_FIELDS),
    "raw_transactions": _build_staging_schema(TRANSACTION_FIELDS),
    "raw_train": _build_staging_schema(LABEL_FIELDS),
    "prior_scores": "msno string, churn_prob double, scored_at timestamp_ntz",
    "feed_lines": "file_name string, line_no bigint, line_text string",
}

PROFILE_COLUMNS = ("city", "bd_clean", "gender", "registered_via", "registration_date")

TRANSACTION_COLUMNS = (
    "msno",
    "payment_method_id",
    "payment_plan_days",
    "plan_list_price",
    "actual_amount_paid",
    "is_auto_renew",
    "is_cancel",
    "transaction_date",
    "membership_expire_date",
    "expire_date_valid",
    "plan_days_valid",
)

# The model input columns, in feature table order.
MODEL_INPUTS = (
    "bd_clean",
    "gender",
    "city",
    "registered_via",
    "account_age_days",
    "n_tx",
    "tenure_days",
    "recency_days",
    "avg_plan_days",
    "avg_paid",
    "avg_discount",
    "n_distinct_plans",
    "n_payment_methods",
    "auto_renew_share",
    "n_cancels",
    "ever_cancelled",
    "total_paid",
    "n_promo_tx",
    "avg_monthly_value",
    "last_plan_days",
    "last_paid",
    "last_auto_renew",
    "last_is_cancel",
    "last_payment_method",
    "days_to_expiry",
)
FEATURE_COLUMNS = ("msno", "is_churn", *MODEL_INPUTS)
CATEGORICAL_INPUTS = ("gender", "city", "registered_via", "last_payment_method")
NUMERIC_INPUTS = tuple(name for name in MODEL_INPUTS if name not in CATEGORICAL_INPUTS)

# Schemas of the exported marts, with the columns in the order the dashboard expects.
MART_SCHEMAS = {
    "metrics": (
        "as_of_date date, active_customers bigint, mrr double, arpu double, "
        "monthly_churn_rate double, avg_lifetime_months double, ltv double, arr double, "
        "computed_at timestamp_ntz"
    ),
    "mrr_monthly": (
        "month date, active_customers bigint, mrr double, arpu double, "
        "mrr_mom_change double, mrr_mom_pct double"
    ),
    "cohort_retention": (
        "cohort_month date, month_offset int, active_customers bigint, cohort_size bigint, "
        "retention_pct double"
    ),
    "churn_by_segment": (
        "segment_type string, segment string, labeled bigint, churned bigint, churn_pct double"
    ),
    "risk_distribution": (
        "band int, score_lo int, score_hi int, customers bigint, avg_churn_prob double, "
        "pct_of_base double"
    ),
    "revenue_at_risk": (
        "band int, score_lo int, active_customers bigint, mrr_in_band double, "
        "expected_monthly_revenue_at_risk double"
    ),
    "high_risk_customers": (
        "msno string, risk_score smallint, churn_prob double, city smallint, gender string, "
        "days_to_expiry int, tenure_days int, auto_renew_share double, total_paid bigint"
    ),
}
