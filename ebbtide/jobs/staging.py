"""Load the source CSV files verbatim into staging tables with all-string schemas."""

from collections.abc import Mapping, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide import defaults
from ebbtide.errors import DataError
from ebbtide.jobs.reporting import log_summary
from ebbtide.operators.frames import union_by_name
from ebbtide.operators.validation import require_no_violations
from ebbtide.session import checkpoint, run_concurrently
from ebbtide.sources import source_files
from ebbtide.warehouse import Warehouse


def _load_table(
    warehouse: Warehouse, name: str, paths: list[str], header: list[str]
) -> DataFrame:
    source_df = source_files.read_sources(warehouse.spark, paths, header)
    try:
        with warehouse.table(name).replacing(source_df) as staged_df:
            counts_df = checkpoint(source_files.reconcile_sources(paths, staged_df))
            require_no_violations(
                counts_df.filter("NOT counts_match"),
                f"files of {name} did not load in full",
            )
    except Py4JJavaError as error:
        if "MALFORMED_RECORD_IN_PARSING" in str(error):
            raise DataError(
                f"a row in {paths} has too few or too many fields"
            ) from error
        raise
    return counts_df.select(F.lit(name).alias("table_name"), "*")


def load_staging(
    warehouse: Warehouse,
    source_dir: str,
    only: Sequence[str] | None = None,
    manifest: Mapping[str, Sequence[str]] = defaults.SOURCE_FILES,
) -> DataFrame:
    """Overwrite all staging tables, or those in ``only``, and return per-file row and cell counts.

    All files and headers are validated before any write. A table is overwritten only if every
    row matches the header's field count and the row counts reconcile with the source data lines.
    """
    if unknown_tables := set(only or ()) - set(manifest):
        raise ValueError(
            f"unknown staging tables {sorted(unknown_tables)}; choose from {list(manifest)}"
        )
    spark = warehouse.spark
    paths_by_table = {
        name: [f"{source_dir}/{file}" for file in manifest[name]]
        for name in only or manifest
    }
    headers = run_concurrently(
        spark,
        *[
            partial(source_files.read_common_header, spark, paths)
            for paths in paths_by_table.values()
        ],
    )
    load_tasks = [
        partial(_load_table, warehouse, name, paths, header)
        for (name, paths), header in zip(paths_by_table.items(), headers)
    ]
    counts_df = union_by_name(run_concurrently(spark, *load_tasks))
    log_summary("staged", counts_df)
    return counts_df
