"""Exact profiling statistics for the staged data, used to justify the cleaning rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide import defaults
from ebbtide.functions.parsing import empty_to_null, parse_integer
from ebbtide.operators.cleaning import parse_transactions
from ebbtide.operators.frames import (
    explode_named_values,
    add_pushdown_barrier,
    create_values_df,
    union_by_name,
    sum_or_zero,
)
from ebbtide.operators.repeats import pack_events
from ebbtide.schemas import SOURCE_FILE

# Expected ranges of the numeric fields, inclusive. Dates are compared as yyyyMMdd integers.
MEMBER_RANGES = {"bd": defaults.AGE_RANGE}
TRANSACTION_RANGES = {
    "payment_plan_days": (1, 450),
    "plan_list_price": (0, 2000),
    "actual_amount_paid": (0, 2000),
    "transaction_date": (20150101, 20170331),
    "membership_expire_date": (20150101, 20181231),
}

# Categorical fields to profile, each a single column or a cross-tabulated pair.
MEMBER_CATEGORIES = {name: (name,) for name in ("gender", "city", "registered_via")}
TRANSACTION_CATEGORIES = {
    "payment_method_id": ("payment_method_id",),
    "auto_renew_cancel": ("is_auto_renew", "is_cancel"),
}


def profile_columns(staged: DataFrame) -> DataFrame:
    """Compute missing (null or empty) and distinct counts, min and max for each string column."""
    columns = {
        name: empty_to_null(name) for name in staged.columns if name != SOURCE_FILE
    }
    frequencies = (
        staged.select(explode_named_values(columns, "column_name", "text"))
        .groupBy("column_name", "text")
        .agg(F.count("*").alias("n"))
    )
    missing_count = sum_or_zero(F.when(F.col("text").isNull(), F.col("n")))
    return (
        union_by_name(
            [frequencies, create_values_df(staged.sparkSession, "column_name", columns)]
        )
        .groupBy("column_name")
        .agg(
            sum_or_zero("n").alias("row_count"),
            missing_count.alias("missing_rows"),
            F.try_divide(missing_count, F.sum("n")).alias("missing_share"),
            F.count("text").alias("distinct_values"),
            F.min("text").alias("min_text"),
            F.max("text").alias("max_text"),
        )
    )


def profile_ranges(
    staged: DataFrame, ranges: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Count each column's values that are null, unparsable, or below, within or above its range."""
    numeric_columns = {
        f"number_{name}": F.when(
            F.col(name).rlike(r"\A-?[0-9]{1,18}\z"), F.col(name).cast("long")
        )
        for name in ranges
    }
    profile_exprs = [f"""struct(
            '{name}' AS column_name,
            count(*) - count({name}) AS null_rows,
            count({name}) - count(number_{name}) AS unparsable_rows,
            count_if(number_{name} < {low}) AS below_rows,
            count_if(number_{name} BETWEEN {low} AND {high}) AS inside_rows,
            count_if(number_{name} > {high}) AS above_rows,
            min(number_{name}) AS min_value,
            max(number_{name}) AS max_value
        )""" for name, (low, high) in ranges.items()]
    parsed = add_pushdown_barrier(
        staged.withColumns(numeric_columns), list(numeric_columns)
    )
    return parsed.selectExpr(f"inline(array({', '.join(profile_exprs)}))")


def value_counts(staged: DataFrame, fields: Mapping[str, Sequence[str]]) -> DataFrame:
    """Compute the row count and share of each value, or pair of values, per field."""
    field_structs = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.col(first).alias("value_a"),
            (F.col(*second) if second else F.lit(None).cast("string")).alias("value_b"),
        )
        for name, (first, *second) in fields.items()
    ]
    return (
        staged.select(F.inline(F.array(*field_structs)))
        .groupBy("field_name", "value_a", "value_b")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "row_share", F.col("row_count") / staged.select(F.count("*")).scalar()
        )
    )


def profile_payments(raw_transactions: DataFrame) -> DataFrame:
    """Compute counts and shares of zero, negative and off-list payments, and list price range."""
    amounts = raw_transactions.select(
        parse_integer("plan_list_price").alias("price"),
        parse_integer("actual_amount_paid").alias("paid"),
    )
    checks = {"zero": "paid = 0", "negative": "paid < 0", "off_list": "paid <> price"}
    return amounts.selectExpr(
        "count(*) AS row_count",
        *[
            f"count_if({predicate}) AS {name}_rows"
            for name, predicate in checks.items()
        ],
        *[
            f"try_divide(count_if({checks[name]}), count(*)) AS {name}_share"
            for name in checks
        ],
        "min(price) AS min_price",
        "max(price) AS max_price",
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Count duplicate rows, ignoring the source file, and the duplicate groups that span files."""
    key_columns = [name for name in df.columns if name != SOURCE_FILE]
    groups = df.groupBy(*key_columns).agg(
        F.count("*").alias("n"),
        (F.min(SOURCE_FILE) != F.max(SOURCE_FILE)).alias("cross_file"),
    )
    return groups.agg(
        sum_or_zero("n").alias("row_count"),
        F.count_if(F.col("n") > 1).alias("duplicate_groups"),
        (sum_or_zero("n") - F.count("*")).alias("surplus_rows"),
        F.count_if("cross_file").alias("cross_file_groups"),
        F.coalesce(F.max("n"), F.lit(0)).alias("largest_group"),
    )


def _serialize_rows(staged: DataFrame) -> DataFrame:
    """Serialize each row's fields into one string, which roughly halves its size in a sort.

    Fields are length-prefixed and null is encoded as a dash, so only equal rows give equal strings.
    """
    encoded_fields = [
        F.coalesce(
            F.concat(F.octet_length(name).cast("string"), F.lit(":"), name), F.lit("-")
        )
        for name in staged.drop(SOURCE_FILE).columns
    ]
    return staged.select(F.concat(*encoded_fields).alias("fields"), SOURCE_FILE)


def profile_duplicates(raw_transactions: DataFrame) -> DataFrame:
    """Count duplicate billing rows, both as raw strings (``text``) and once parsed (``typed``)."""
    valid_transactions = parse_transactions(raw_transactions).filter(
        "bad_column IS NULL"
    )
    comparisons = {
        "text": _serialize_rows(raw_transactions),
        "typed": pack_events(valid_transactions.select("event.*", SOURCE_FILE)),
    }
    return union_by_name(
        count_duplicates(df).select(F.lit(name).alias("comparison"), "*")
        for name, df in comparisons.items()
    )


def profile_plan_rates(
    transactions: DataFrame, days_per_month: int = defaults.DAYS_PER_MONTH
) -> DataFrame:
    """Compute mean prices per plan length. Similar monthly values indicate comparable plans."""
    plan_days = F.col("payment_plan_days")
    monthly_value = F.col("avg_paid") * days_per_month / plan_days
    return (
        transactions.groupBy(plan_days)
        .agg(
            F.count("*").alias("n_tx"),
            F.count_distinct("msno").alias("customers"),
            F.avg("plan_list_price").alias("avg_list_price"),
            F.avg("actual_amount_paid").alias("avg_paid"),
        )
        .withColumn("avg_monthly_value", F.when(plan_days > 0, monthly_value))
    )
