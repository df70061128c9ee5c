"""Compare a DataFrame with expected rows or a SQL query result, ignoring row order."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from ebbtide.schemas import INPUT_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, including duplicates, with a float tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _rows_with_string_dates(table: pa.Table) -> Iterable[tuple]:
    """Return rows with dates as strings, since an interval can end after Python's ``date.max``."""
    columns = [
        column.cast("string") if column.type == pa.date32() else column
        for column in table
    ]
    return zip(*[column.to_pylist() for column in columns])


def assert_matches_sql(
    actual_df: DataFrame,
    sql: str,
    data_dir: str,
    tables: Iterable[str] = tuple(INPUT_SCHEMAS),
) -> None:
    """Assert that ``actual_df`` has the same columns, types and rows as ``sql`` run in DuckDB."""
    with duckdb.connect() as connection:
        for table in tables:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        duckdb_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
        expected = connection.sql(sql).to_arrow_table()
    expected_dtypes = [
        (name, _SPARK_TYPES.get(sql_type, sql_type.lower()))
        for name, sql_type, *_ in duckdb_schema
    ]
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} != {expected_dtypes}"
    assert_same_rows(
        _rows_with_string_dates(actual_df.toArrow()), _rows_with_string_dates(expected)
    )


def get_single_row(df: DataFrame) -> Row:
    """Return the only row of ``df``, failing unless there is exactly one."""
    (row,) = df.collect()
    return row


def collect_as_dict(df: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect two columns into a dict, asserting that the keys are unique."""
    pairs = df.select(key_column, value_column).collect()
    assert len(dict(pairs)) == len(pairs), f"{key_column} repeats"
    return dict(pairs)
