"""Mergeable quantile sketches stored as tables of bucket counts.

Buckets grow geometrically, so quantile estimates are within ``RELATIVE_ACCURACY`` of the true
value and a sketch has at most a few thousand rows regardless of input size. Merging sums the
bucket counts and is order-independent. See Masson, Rim and Lee, "DDSketch" (2019).
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ACCURACY = 0.01
# Smaller values are treated as 0 and assigned to the null bucket.
MIN_INDEXABLE_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ACCURACY) / (1 - RELATIVE_ACCURACY)


def build_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Build a sketch of ``value_col`` per group. Values must be non-negative; nulls are ignored."""
    bucket = F.when(
        F.col(value_col) >= MIN_INDEXABLE_VALUE,
        F.ceil(F.log(value_col) / math.log(_BUCKET_GROWTH_FACTOR)),
    )
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, bucket.alias("bucket"))
        .count()
    )


def merge_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches into one per group by summing their bucket counts."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``count`` and estimates for ``quantiles`` (column name to probability)."""
    window = Window.partitionBy(*group_cols)
    bucket_value = F.coalesce(
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        F.lit(0.0),
    )
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("count"),
            *[
                F.min(F.when(F.col("reached") >= probability, bucket_value)).alias(name)
                for name, probability in quantiles.items()
            ],
        )
    )
