"""DataFrame utilities shared by the other operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_aggregates(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row."""
    unioned = union_by_name(single_row_dfs)
    return unioned.selectExpr(
        *[f"max(`{name}`) AS `{name}`" for name in unioned.columns]
    )


def create_values_df(
    spark: SparkSession, name: str, values: Iterable[object]
) -> DataFrame:
    """Create one row per value. Union the result with a report's input to keep empty groups."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(name)
    )


def explode_named_values(
    values: Mapping[str, Column], name_column: str, value_column: str
) -> Column:
    """Unpivot ``values`` into one row per entry, with a name column and a value column."""
    stack_args = [arg for name, value in values.items() for arg in (F.lit(name), value)]
    return F.stack(F.lit(len(values)), *stack_args).alias(name_column, value_column)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def add_pushdown_barrier(df: DataFrame, expensive_columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown so that downstream filters do not recompute ``expensive_columns``.

    Spark pushes a filter below a projection by inlining the projected expressions, so a column
    used in five predicates would be computed six times. Filters on a generator's output cannot be
    pushed below it, and this generator emits each row once.
    """
    other_columns = [name for name in df.columns if name not in expensive_columns]
    return df.select(*other_columns, F.inline(F.array(F.struct(*expensive_columns))))


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a stored or checkpointed table estimated to fit in ``max_bytes``.

    Larger tables fall back to a shuffle join, where AQE splits skewed partitions.
    """
    rows = lookup.select(F.struct("*").alias("row"))
    size_bytes = rows.select(
        sum_or_zero(_estimate_bytes(F.col("row"), lookup.schema))
    ).first()[0]
    return F.broadcast(lookup) if size_bytes <= max_bytes else lookup


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size as an 8-byte slot plus any variable-length payload."""
    slot_bytes = F.lit(8).cast("long")

    def array_bytes(items: Column, item_type: DataType) -> Column:
        return F.aggregate(
            items, slot_bytes, lambda acc, x: acc + _estimate_bytes(x, item_type)
        )

    match data_type:
        case StringType() | BinaryType():
            payload = F.octet_length(value)
        case StructType():
            payload = sum(
                _estimate_bytes(value[field.name], field.dataType)
                for field in data_type
            )
        case ArrayType():
            payload = array_bytes(value, data_type.elementType)
        case MapType():
            keys = F.map_keys(value)
            values = F.map_values(value)
            payload = array_bytes(keys, data_type.keyType) + array_bytes(
                values, data_type.valueType
            )
        case _:
            return slot_bytes
    return F.coalesce(slot_bytes + payload, slot_bytes)
