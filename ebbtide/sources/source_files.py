"""Read the raw source CSV files without cleaning or casting.

A source is a UTF-8 file with a header, or a directory of that name whose part files each have one.
"""

import csv
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ebbtide.errors import DataError
from ebbtide.operators.frames import union_by_name, sum_or_zero
from ebbtide.schemas import SOURCE_FILE
from ebbtide.sources.filesystem import require_existing_path

_RAW_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "escape": '"',
    # Values never contain a newline, so only an unquoted empty field is read as null.
    "nullValue": "\n",
    "emptyValue": "",
}


def get_source_name(path: str) -> str:
    """Return the base name of ``path``, used to tag rows with their source file."""
    return posixpath.basename(path.rstrip("/"))


def _read_header(spark: SparkSession, path: str) -> list[str]:
    first_line = spark.read.text(require_existing_path(spark, path)).first()
    if first_line is None or not first_line.value:
        raise DataError(f"source file {path} has no header")
    return next(csv.reader([first_line.value]))


def read_common_header(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Validate that all files exist and have the same header, and return its column names."""
    expected_header, *other_headers = [_read_header(spark, path) for path in paths]
    for path, header in zip(paths[1:], other_headers):
        if header != expected_header:
            raise DataError(
                f"the header of {path} is {header}, but that of {paths[0]} is {expected_header}"
            )
    return expected_header


def read_sources(
    spark: SparkSession, paths: Sequence[str], header: Sequence[str]
) -> DataFrame:
    """Read all rows as untrimmed strings tagged with their source. Malformed rows fail the read."""
    schema = StructType([StructField(name, StringType()) for name in header])
    return union_by_name(
        spark.read.csv(path, schema, **_RAW_CSV_OPTIONS).withColumn(
            SOURCE_FILE, F.lit(get_source_name(path))
        )
        for path in paths
    )


def reconcile_sources(paths: Sequence[str], staged_df: DataFrame) -> DataFrame:
    """Compare data line and staged row counts per source, and count null and empty values."""
    lines_df = union_by_name(
        staged_df.sparkSession.read.text(path).select(
            F.lit(get_source_name(path)).alias("source_file"), "_metadata.file_path"
        )
        for path in paths
    )
    expected_counts_df = lines_df.groupBy("source_file", "file_path").agg(
        (F.count("*") - 1).alias("expected_rows")
    )
    data_columns = [
        staged_df[f"`{name}`"] for name in staged_df.columns if name != SOURCE_FILE
    ]
    loaded_counts_df = staged_df.groupBy(F.col(SOURCE_FILE).alias("source_file")).agg(
        F.count("*").alias("loaded_rows"),
        sum(F.count_if(column.isNull()) for column in data_columns).alias("null_cells"),
        sum(F.count_if(column == "") for column in data_columns).alias("empty_cells"),
    )
    count_columns = ("expected_rows", "loaded_rows", "null_cells", "empty_cells")
    return (
        union_by_name([expected_counts_df, loaded_counts_df])
        .groupBy("source_file")
        .agg(*[sum_or_zero(name).alias(name) for name in count_columns])
        .withColumn("counts_match", F.col("expected_rows") == F.col("loaded_rows"))
    )
