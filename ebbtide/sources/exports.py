"""Exports for downstream tools: CSV marts for the dashboard and a Parquet customer snapshot."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbtide.errors import DataError
from ebbtide.schemas import MART_SCHEMAS
from ebbtide.sources.filesystem import FileSystem, require_existing_path

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def _format_plain_decimal(number: Column) -> Column:
    """Format large monetary amounts without Spark's scientific notation, such as ``1.0E7``."""
    padded = number.cast("decimal(38,10)").cast("string")
    trimmed = F.regexp_replace(padded, r"(?<=[0-9])0+\z", "")
    return F.when(F.abs(number).between(1e7, 1e27), trimmed).otherwise(
        number.cast("string")
    )


def write_mart(
    mart_df: DataFrame, folder: str, name: str, order_by: Sequence[Column]
) -> None:
    """Atomically write a mart to a single sorted file, ``<name>.csv``.

    Marts are aggregates or top-N lists, so they fit in a single partition.
    """
    output_columns = [
        (
            _format_plain_decimal(F.col(column)).alias(column)
            if sql_type == "double"
            else column
        )
        for column, sql_type in mart_df.dtypes
    ]
    fs = FileSystem(mart_df.sparkSession, folder)
    temp_dir = f"{folder}/_{name}-{uuid.uuid4().hex}"
    sorted_df = (
        mart_df.repartition(1).sortWithinPartitions(*order_by).select(*output_columns)
    )
    try:
        sorted_df.write.options(
            **_CSV_OPTIONS, maxRecordsPerFile=0, compression="none"
        ).csv(temp_dir)
        (part_file,) = fs.glob(f"{temp_dir}/part-*")
        fs.publish(part_file, f"{folder}/{name}.csv")
    finally:
        fs.discard(temp_dir)


def read_mart_text(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an exported mart as string columns named by its CSV header."""
    path = require_existing_path(spark, f"{folder}/{name}.csv")
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path)


def read_mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an exported mart and cast it to its schema. Empty or invalid values become null."""
    raw_df = read_mart_text(spark, folder, name)
    schema = StructType.fromDDL(MART_SCHEMAS[name])
    if missing := [column for column in schema.names if column not in raw_df.columns]:
        raise DataError(f"the file of mart {name} lacks the columns {missing}")
    return raw_df.select(
        *[F.col(field.name).try_cast(field.dataType) for field in schema]
    )


def write_customer_snapshot(customers_df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the ``customers.parquet`` snapshot and read it back."""
    path = f"{folder}/customers.parquet"
    customers_df.write.mode("overwrite").parquet(path)
    return customers_df.sparkSession.read.parquet(path)
