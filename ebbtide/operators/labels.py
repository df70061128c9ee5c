"""Check the quality of the provided churn labels and derive labels from billing history."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide import defaults
from ebbtide.functions.order_keys import build_sort_key
from ebbtide.operators.features import TRANSACTION_ORDER
from ebbtide.operators.frames import create_values_df, union_by_name
from ebbtide.operators.subscriptions import billing_day_window, is_purchase
from ebbtide.operators.validation import count_rows_per_key
from ebbtide.schemas import SOURCE_FILE

# The first month with a month of history before it.
FIRST_DUE_MONTH = date(2015, 2, 1)


def compute_label_rate_by_source(raw_train: DataFrame) -> DataFrame:
    """Compute the total, labeled and churned row counts and the churn rate per label file."""
    return (
        raw_train.groupBy(F.col(SOURCE_FILE).alias("source_file"))
        .agg(
            F.count("*").alias("row_count"),
            F.count("is_churn").alias("labeled"),
            F.count_if(F.col("is_churn") == "1").alias("churned"),
        )
        .withColumn("churn_rate", F.try_divide("churned", "labeled"))
    )


def count_label_conflicts(
    raw_train: DataFrame,
    first_file: str = defaults.PREVIOUS_LABEL_FILE,
    second_file: str = defaults.LABEL_FILE,
) -> DataFrame:
    """Count the accounts shared by two label files and those whose raw labels conflict."""

    def select_labels(file_name: str, side: str) -> DataFrame:
        file_rows = raw_train.filter(F.col(SOURCE_FILE) == file_name)
        return file_rows.selectExpr(
            "msno", f"true AS in_{side}", f"is_churn AS {side}_label"
        )

    return (
        select_labels(first_file, "first")
        .join(select_labels(second_file, "second"), "msno", "full")
        .selectExpr(
            "count_if(in_first AND in_second) AS shared_ids",
            "count_if(in_second IS NULL) AS only_first",
            "count_if(in_first IS NULL) AS only_second",
            "count_if(first_label <> second_label) AS conflicts",
        )
        .withColumn("conflict_share", F.try_divide("conflicts", "shared_ids"))
    )


def compute_label_coverage(
    raw_train: DataFrame, raw_transactions: DataFrame, raw_members: DataFrame
) -> DataFrame:
    """Count labeled accounts missing transactions or a profile, per file and overall.

    The overall row has a null ``source_file``.
    """
    row_counts = count_rows_per_key(
        {"bills": raw_transactions, "profiles": raw_members}
    )
    accounts = (
        raw_train.join(row_counts, "msno", "left")
        .selectExpr(
            "msno",
            f"explode(array({SOURCE_FILE}, NULL)) AS source_file",
            "coalesce(bills, 0) = 0 AS unbilled",
            "coalesce(profiles, 0) = 0 AS unknown",
        )
        .distinct()
    )
    return (
        union_by_name(
            [accounts, create_values_df(raw_train.sparkSession, "source_file", [None])]
        )
        .groupBy("source_file")
        .agg(
            F.count("msno").alias("labeled_ids"),
            F.count_if("unbilled").alias("without_transactions"),
            F.count_if("unknown").alias("without_profile"),
            F.count_if(F.col("unbilled") & F.col("unknown")).alias("without_both"),
        )
    )


def build_expiry_histogram(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Count labeled customers and their transactions by expiry month.

    The peak identifies the month that the labels describe.
    """
    return (
        transactions.filter("membership_expire_date IS NOT NULL")
        .groupBy(
            "msno", F.trunc("membership_expire_date", "month").alias("expiry_month")
        )
        .agg(F.count("*").alias("n_tx"))
        .join(labels.filter("is_churn IS NOT NULL").select("msno"), "msno")
        .groupBy("expiry_month")
        .agg(F.sum("n_tx").alias("n_tx"), F.count("*").alias("customers"))
    )


def _aggregate_daily_purchases(
    transactions: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    """Return the last transaction's terms and the latest purchase expiry per customer and day.

    Dates before ``first_day`` are clamped to the day before it, which bounds the rows per customer.
    """
    sort_key = build_sort_key(transactions, TRANSACTION_ORDER)
    return (
        transactions.filter(F.col("transaction_date") <= last_day)
        .groupBy("msno", F.greatest("transaction_date", first_day - 1).alias("day"))
        .agg(
            F.max_by("membership_expire_date", sort_key).alias("expire_date"),
            F.max_by("is_auto_renew", sort_key).alias("is_auto_renew"),
            F.max(F.when(is_purchase(), F.col("membership_expire_date"))).alias(
                "until"
            ),
        )
        .withColumnRenamed("day", "transaction_date")
    )


def derive_renewal_gap_labels(
    transactions: DataFrame,
    first_month: date = FIRST_DUE_MONTH,
    last_month: date = defaults.CUTOFF,
    grace_days: int = defaults.GRACE_PERIOD_DAYS,
) -> DataFrame:
    """Label each membership due for renewal as churned unless it is renewed in time.

    A customer is due in a month if their last transaction before that month expires within it. A
    renewal is a valid purchase that extends the membership, made between the start of the month
    and ``grace_days`` after the expiry. Duplicate events do not affect the result.
    """
    first_day = F.lit(first_month.replace(day=1))
    last_day = F.last_day(F.lit(last_month))
    purchase_struct = F.when(
        F.col("until").isNotNull(), F.struct("transaction_date", "until")
    )
    full_history_window = billing_day_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    month = F.col("expiry_month")
    due_memberships = (
        _aggregate_daily_purchases(transactions, first_day, last_day + grace_days)
        .withColumns(
            {
                "expiry_month": F.trunc("expire_date", "month"),
                "next_date": F.lead("transaction_date").over(billing_day_window()),
                "next_until": F.lead("until").over(billing_day_window()),
                "purchases": F.collect_list(purchase_struct).over(full_history_window),
            }
        )
        .filter(month.between(first_day, last_day))
        .filter(
            (F.col("transaction_date") < month)
            & (F.coalesce("next_date", month) >= month)
        )
    )

    def extension_date(purchase: Column) -> Column:
        extends = (purchase["transaction_date"] >= month) & (
            purchase["until"] > F.col("expire_date")
        )
        return F.when(extends, purchase["transaction_date"])

    # Fast path: the next billing day is usually the renewal, which avoids scanning the history.
    extended_on = F.when(
        F.col("next_until") > F.col("expire_date"), F.col("next_date")
    ).otherwise(F.array_min(F.transform("purchases", extension_date)))
    within_grace_period = F.col("extended_on") <= F.date_add("expire_date", grace_days)
    renewal_date = F.when(within_grace_period, F.col("extended_on"))
    return due_memberships.withColumn("extended_on", extended_on).select(
        "msno",
        "expiry_month",
        "expire_date",
        "is_auto_renew",
        renewal_date.alias("renewal_date"),
        renewal_date.isNull().alias("is_churn"),
    )


def compute_monthly_renewal_churn(gap_labels: DataFrame) -> DataFrame:
    """Compute churn among due memberships by month and billing mode (auto-renew or manual)."""
    billing_mode = F.when(F.col("is_auto_renew"), "auto").otherwise("manual")
    return (
        gap_labels.groupBy("expiry_month", billing_mode.alias("billing_mode"))
        .agg(
            F.count("*").alias("due_customers"),
            F.count_if("is_churn").alias("churned"),
            F.count_if(F.col("renewal_date") > F.col("expire_date")).alias(
                "late_renewals"
            ),
        )
        .withColumn("churn_rate", F.col("churned") / F.col("due_customers"))
        .withColumn(
            "avg_lifetime_months", F.try_divide(F.lit(1.0), F.col("churn_rate"))
        )
    )


def audit_labels(given_labels: DataFrame, derived_labels: DataFrame) -> DataFrame:
    """Compare one month's provided and derived labels for each account."""
    match_status = (
        F.when(F.col("derived_churn").isNull(), "not_due")
        .when(F.col("given_churn").isNull(), "unlabeled")
        .when(F.col("given_churn") == F.col("derived_churn"), "agree")
        .otherwise("disagree")
    )
    return (
        given_labels.selectExpr("msno", "is_churn AS given_churn")
        .join(
            derived_labels.selectExpr("msno", "is_churn AS derived_churn"),
            "msno",
            "full",
        )
        .withColumn("verdict", match_status)
    )
