"""Read staged input tables, each a ``<table>.parquet`` file or directory in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from ebbtide.errors import MissingInputError
from ebbtide.schemas import INPUT_SCHEMAS
from ebbtide.sources.filesystem import FileSystem, require_existing_path
from ebbtide.sources.tables import Table

# When reading from a warehouse, prior scores come from that warehouse's own model.
_WAREHOUSE_TABLE_NAMES = {"prior_scores": "customer_risk_scores"}


def read_staged(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, or its stored schema if in a warehouse."""
    path = f"{data_dir}/{table_name}.parquet"
    if FileSystem(spark, path).exists(path):
        return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(path)
    warehouse_table = Table(
        spark, f"{data_dir}/{_WAREHOUSE_TABLE_NAMES.get(table_name, table_name)}"
    )
    if not warehouse_table.exists():
        raise MissingInputError(
            f"neither {path} nor a table in {warehouse_table.path} exists"
        )
    return warehouse_table.read()


def stream_staged(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so that a single file also matches; a literal path must be a directory.
    return reader.parquet(
        f"{require_existing_path(spark, data_dir)}/{{{table_name}.parquet}}"
    )
