"""Running totals and ranks over groups of any size.

A window function sorts each group in a single task. These operators range-partition the rows
instead, then offset each partition by the totals of the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.operators.frames import union_by_name
from ebbtide.session import checkpoint


def with_running_totals(
    df: DataFrame,
    amounts: Mapping[str, Column],
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each amount, within the groups of ``by``.

    The running total includes the current row. ``order_by`` must be unique within a group.
    """
    running_columns = [f"running_{name}" for name in amounts]
    total_columns = [f"total_{name}" for name in amounts]
    # Range bounds are sampled, so checkpoint to keep the partitions identical across both reads.
    partitioned = checkpoint(
        df.withColumns(dict(zip(running_columns, amounts.values())))
        .repartitionByRange(*by, *order_by)
        .withColumn("_slice", F.spark_partition_id())
    )

    group_window = Window.partitionBy(*by).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_offsets = (
        partitioned.groupBy("_slice", *by)
        .agg(*[F.sum(name).alias(name) for name in running_columns])
        .select(
            "_slice",
            *by,
            F.lit(True).alias("_opening"),
            *[
                F.sum(name).over(full_window).alias(total)
                for name, total in zip(running_columns, total_columns)
            ],
            *[
                F.sum(name).over(preceding_window).alias(name)
                for name in running_columns
            ],
        )
    )

    running_window = (
        Window.partitionBy("_slice", *by)
        .orderBy(F.desc_nulls_last("_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name([partitioned, partition_offsets])
        # Hash partitioning would assign several ranges to some tasks and none to others.
        .repartitionById(max(partitioned.rdd.getNumPartitions(), 1), "_slice")
        .withColumns(
            {name: F.sum(name).over(running_window) for name in running_columns}
            | {name: F.max(name).over(running_window) for name in total_columns}
        )
        .filter(F.col("_opening").isNull())
        .drop("_slice", "_opening")
    )


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``rank`` and the ``group_size`` within each group of ``by``."""
    counted = with_running_totals(df, {"rows": F.lit(1)}, order_by, by)
    return counted.withColumnsRenamed(
        {"running_rows": "rank", "total_rows": "group_size"}
    )
