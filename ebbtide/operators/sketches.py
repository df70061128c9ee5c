"""Approximate aggregations using bounded-size sketches, where exact results are too expensive."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide import defaults
from ebbtide.functions.dates import explode_periods, month_start
from ebbtide.operators.frames import (
    explode_named_values,
    create_values_df,
    union_by_name,
)
from ebbtide.operators.subscriptions import (
    aggregate_billing_days,
    build_coverage_timeline,
    explode_interval_months,
)

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# A column's per-partition sketches are merged in this many groups before the final merge.
_MERGE_GROUPS = 256


def build_monthly_customer_sketches(
    events: DataFrame,
    first_month: date = defaults.HISTORY_START,
    last_month: date = defaults.HISTORY_END,
    precision: int = 15,
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the customers with coverage in each month.

    Each has ``2 ** precision`` buckets; the default gives a standard error of about 0.6 percent.
    """
    return (
        explode_interval_months(
            build_coverage_timeline(aggregate_billing_days(events)),
            first_month,
            last_month,
        )
        .groupBy("month_index")
        .agg(F.hll_sketch_agg(F.xxhash64("msno"), precision).alias("sketch"))
        .select(month_start("month_index").alias("month"), "sketch")
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per month, quarter, year and overall from monthly sketches."""
    levels = ("month", "quarter", "year", "total")
    return (
        sketches.select("sketch", explode_periods(F.col("month"), levels))
        .groupBy("period_level", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_customers"))
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of numeric columns, with relative rank error at most ``rank_error``."""
    numeric_columns = {name: F.col(name).cast("double") for name in columns}
    unpivoted = df.select(
        explode_named_values(numeric_columns, "feature_name", "value")
    )
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        union_by_name(
            [unpivoted, create_values_df(df.sparkSession, "feature_name", columns)]
        )
        .groupBy("feature_name")
        .agg(
            F.count("value").alias("n_values"),
            F.percentile_approx("value", fractions, math.ceil(1 / rank_error)).alias(
                "quantiles"
            ),
        )
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("position", "pct"))
        .selectExpr(
            "feature_name", "pct", "n_values", "quantiles[position] AS approx_value"
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.001
) -> DataFrame:
    """Find the values that occur in at least ``min_share`` of the rows of each string column.

    There are no false negatives, and no value below half that share is reported. The count error
    is at most ``min_share / 4`` times the number of rows.
    """
    max_items_tracked = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share) + 1
    # Partitions only share a merge group when the input has more partitions than groups.
    merge_group = F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
    return (
        df.withColumn("merge_group", merge_group)
        .select(
            "merge_group",
            explode_named_values(
                {name: F.col(name) for name in columns}, "column_name", "text"
            ),
        )
        .groupBy("column_name", "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(text, {max_items_tracked}) AS sketch"),
            F.count("*").alias("n"),
        )
        .groupBy("column_name")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("n").alias("total_rows"),
        )
        .selectExpr(
            "column_name",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (value_text, approx_rows)",
            "total_rows",
        )
        .filter(F.col("value_text").isNotNull())
        .filter(F.col("approx_rows") >= 0.75 * min_share * F.col("total_rows"))
    )
