"""Key uniqueness, referential integrity and the data quality checks that gate the clean tables.

Parquet enforces no constraints, so they are measured here and enforced by the jobs.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide import defaults
from ebbtide.errors import DataError
from ebbtide.functions.rounding import rounded_percent
from ebbtide.operators.cleaning import flag_transactions, parse_transactions
from ebbtide.operators.frames import (
    explode_named_values,
    create_values_df,
    combine_aggregates,
    union_by_name,
    sum_or_zero,
)
from ebbtide.operators.repeats import deduplicate_and_cluster_by_plan
from ebbtide.schemas import SOURCE_FILE

# (child, parent) table pairs: every account in the child is expected to exist in the parent.
ACCOUNT_RELATIONSHIPS = {
    "transactions_members": ("raw_transactions", "raw_members"),
    "labels_transactions": ("raw_train", "raw_transactions"),
    "labels_members": ("raw_train", "raw_members"),
    "scores_transactions": ("prior_scores", "raw_transactions"),
}


def find_key_violations(df: DataFrame, key: str = "msno") -> DataFrame:
    """Return the null or duplicate key values, each with its row ``count``."""
    return df.groupBy(key).count().filter(F.col(key).isNull() | (F.col("count") > 1))


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise a ``DataError`` with the count and a sample row if there are any violations."""
    if count := violations.count():
        raise DataError(
            f"{message}: {count} found, such as {violations.first().asDict()}"
        )


def count_rows_per_key(tables: Mapping[str, DataFrame], key: str = "msno") -> DataFrame:
    """Return one row per key value, with a row count column for each table."""
    tagged_keys = union_by_name(
        table.select(key, F.lit(index).alias("_table"))
        for index, table in enumerate(tables.values())
    )
    counts = [
        F.count_if(F.col("_table") == index).alias(name)
        for index, name in enumerate(tables)
    ]
    return tagged_keys.groupBy(key).agg(*counts)


def find_orphan_accounts(
    tables: Mapping[str, DataFrame],
    relationships: Mapping[str, tuple[str, str]] = ACCOUNT_RELATIONSHIPS,
) -> DataFrame:
    """Return each relationship's child accounts missing from the parent table, with row counts."""
    orphan_counts = {
        name: F.when(F.col(parent) == 0, F.col(child))
        for name, (child, parent) in relationships.items()
    }
    return (
        count_rows_per_key(tables)
        .select(
            "msno", explode_named_values(orphan_counts, "reference_name", "orphan_rows")
        )
        .filter("orphan_rows > 0")
        .select("reference_name", "msno", "orphan_rows")
    )


def profile_key_uniqueness(
    tables: Mapping[str, DataFrame], key: str = "msno"
) -> DataFrame:
    """Profile ``key`` uniqueness per source file and per table (where ``source_file`` is null)."""
    keys = union_by_name(
        table.select(F.lit(name).alias("table_name"), SOURCE_FILE, key)
        for name, table in tables.items()
    )
    key_counts = (
        keys.withColumn("source_file", F.explode(F.array(SOURCE_FILE, F.lit(None))))
        .groupBy("table_name", "source_file", key)
        .agg(F.count("*").alias("n"))
    )
    return (
        union_by_name(
            [key_counts, create_values_df(keys.sparkSession, "table_name", tables)]
        )
        .groupBy("table_name", "source_file")
        .agg(
            sum_or_zero("n").alias("row_count"),
            F.count("n").alias("distinct_keys"),
            F.count_if(F.col("n") > 1).alias("repeated_keys"),
            (sum_or_zero("n") - F.count("n")).alias("surplus_rows"),
            F.coalesce(F.max("n"), F.lit(0)).alias("max_rows_per_key"),
        )
        .withColumn("is_unique", F.col("surplus_rows") == 0)
    )


def aggregate_staged_events(raw: DataFrame) -> DataFrame:
    """Parse and deduplicate events, ``accepted`` or not; ``staged_rows`` sums to the raw count."""
    is_accepted = F.col("bad_column").isNull().alias("accepted")
    return deduplicate_and_cluster_by_plan(
        parse_transactions(raw).select(is_accepted, "event.*")
    )


def _staged_counts() -> list[Column]:
    return [
        sum_or_zero("staged_rows").alias("raw_rows"),
        sum_or_zero(F.when(~F.col("accepted"), F.col("staged_rows"))).alias(
            "rejected_rows"
        ),
        F.count_if("accepted").alias("distinct_events"),
    ]


def _flag_counts(is_clean: Column) -> list[Column]:
    return [
        F.count_if(is_clean).alias("clean_rows"),
        F.count_if(is_clean & ~F.col("expire_date_valid")).alias("bad_expiry_rows"),
        F.count_if(is_clean & ~F.col("plan_days_valid")).alias("zero_day_rows"),
    ]


def _label_counts(customers: DataFrame) -> DataFrame:
    return customers.selectExpr(
        "count(*) AS customers",
        "count(is_churn) AS labeled",
        "count_if(is_churn) AS churned",
    )


def compute_row_counts(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row of counts for ``build_cleaning_summary`` without building the transactions."""
    events = flag_transactions(aggregate_staged_events(raw))
    event_counts = events.agg(*_staged_counts(), *_flag_counts(F.col("accepted")))
    return combine_aggregates(event_counts, _label_counts(customers))


def compute_audit_counts(
    events: DataFrame,
    customers: DataFrame,
    transactions: DataFrame,
    age_range: tuple[int, int] = defaults.AGE_RANGE,
    genders: Sequence[str] = defaults.GENDERS,
) -> DataFrame:
    """Return one row of counts for ``build_cleaning_checks`` and ``build_cleaning_summary``.

    Expected counts come from ``events``, the materialized output of ``aggregate_staged_events``.
    Observed counts come from the clean tables.
    """
    key_counts = count_rows_per_key(
        {"staged": events, "customer": customers, "billed": transactions}
    ).agg(
        F.count_if(F.col("staged") > 0).alias("staged_accounts"),
        F.count_if(F.col("msno").isNotNull() & (F.col("customer") > 0)).alias(
            "customer_ids"
        ),
        sum_or_zero(F.when(F.col("customer") == 0, F.col("billed"))).alias(
            "orphan_rows"
        ),
    )
    domain_violations = customers.agg(
        F.count_if(~F.col("bd_clean").between(*age_range)).alias("odd_ages"),
        F.count_if(~F.col("gender").isin(*genders)).alias("odd_genders"),
    )
    staged_counts = events.agg(*_staged_counts())
    clean_counts = transactions.agg(*_flag_counts(F.lit(True)))
    return combine_aggregates(
        staged_counts,
        clean_counts,
        _label_counts(customers),
        key_counts,
        domain_violations,
    )


def build_cleaning_checks(counts: DataFrame) -> DataFrame:
    """Evaluate the six observed-versus-expected checks on the ``compute_audit_counts`` output."""
    checks = """
        stack(6,
            'customer_count', customers, staged_accounts,
            'customer_key_unique', customers - customer_ids, 0L,
            'transactions_deduplicated', clean_rows, distinct_events,
            'no_orphans', orphan_rows, 0L,
            'age_in_range', odd_ages, 0L,
            'gender_in_domain', odd_genders, 0L
        ) AS (check_name, observed, expected)
    """
    return counts.selectExpr(checks).withColumn("passed", F.expr("observed = expected"))


def build_cleaning_summary(counts: DataFrame) -> DataFrame:
    """Break staged rows down into rejected, duplicate and clean, with flag and label counts."""
    return counts.select(
        "raw_rows",
        "rejected_rows",
        F.expr("raw_rows - rejected_rows - clean_rows AS duplicate_rows"),
        "clean_rows",
        "bad_expiry_rows",
        "zero_day_rows",
        "customers",
        "labeled",
        rounded_percent(F.col("churned"), F.col("labeled")).alias("churn_pct"),
    )
