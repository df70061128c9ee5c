"""Builders for small test input tables. All accounts and amounts are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbtide.defaults import SOURCE_FILES
from ebbtide.operators.cleaning import clean_transactions
from ebbtide.schemas import INPUT_SCHEMAS

SCORED_AT = datetime(2017, 2, 3, 23, 30)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_raw_transaction(
    msno,
    day,
    expiry,
    *,
    paid=149,
    price=149,
    days=30,
    method=41,
    auto=1,
    cancel=0,
    file="transactions.csv",
) -> tuple:
    """Build a ``raw_transactions`` row, casting all non-null values to strings."""
    values = (msno, method, days, price, paid, auto, day, expiry, cancel, file)
    return tuple(None if value is None else str(value) for value in values)


def _to_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _input_schema(table_name: str) -> pa.Schema:
    columns = [column.split() for column in INPUT_SCHEMAS[table_name].split(", ")]
    return pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or an input table name."""
    struct = StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    return spark.createDataFrame(_to_arrow_table(rows, to_arrow_schema(struct)), struct)


def make_transactions_df(spark: SparkSession, *raw_rows: tuple) -> DataFrame:
    """Create a DataFrame of cleaned transactions from raw transaction rows."""
    return clean_transactions(make_df(spark, "raw_transactions", raw_rows))


def write_table(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows of an input table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, _input_schema(table_name)), path)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, ())
        )
    return str(data_dir)


def format_csv_line(values: Iterable[str | None], quote_all: bool = False) -> str:
    """Format a CSV line, writing nulls as empty fields and quoting empty strings."""

    def format_field(value: str | None) -> str:
        if value is None:
            return ""
        needs_quotes = quote_all or value == "" or "," in value or '"' in value
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    return ",".join(map(format_field, values))


def make_delivery(file_name: str, *lines: str | Sequence) -> list[tuple]:
    """Build ``feed_lines`` rows for one file from literal lines or records to format as CSV."""
    csv_lines = [
        line if isinstance(line, str) else format_csv_line(line) for line in lines
    ]
    return [
        (file_name, line_number, text) for line_number, text in enumerate(csv_lines, 1)
    ]


def write_source_files(source_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the five source CSV files from rows of the staging tables."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for table_name, file_names in SOURCE_FILES.items():
        header = _input_schema(table_name).names[:-1]
        for file_name in file_names:
            rows = [
                row[:-1] for row in tables.get(table_name, ()) if row[-1] == file_name
            ]
            text = "".join(format_csv_line(row) + "\n" for row in [header, *rows])
            (source_dir / file_name).write_text(text, encoding="utf-8")
    return str(source_dir)


def read_rows(data_dir: str, table: str) -> list[tuple]:
    """Read an input table from ``data_dir`` as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


# Eight customers, few enough to calculate every expected value by hand.
EXAMPLE_TABLES = {
    "raw_transactions": [
        # Mid-month renewals, with one duplicate transaction and one after the cutoff.
        make_raw_transaction("A", 20170115, 20170215),
        make_raw_transaction("A", 20170215, 20170315),
        make_raw_transaction("A", 20170215, 20170315, file="transactions_v2.csv"),
        make_raw_transaction("A", 20170315, 20170415, file="transactions_v2.csv"),
        # Discounted 90-day plan starting on the last day of a 31-day month.
        make_raw_transaction(
            "B", 20170131, 20170430, method=38, days=90, price=447, paid=400, auto=0
        ),
        # Expires one day before its first monthly anniversary.
        make_raw_transaction("C", 20170120, 20170219, price=99, paid=99),
        # Starts with a zero-day plan.
        make_raw_transaction("D", 20170105, 20170205, days=0, price=0),
        make_raw_transaction("D", 20170205, 20170305),
        # Cancels with a backdated expiry before the previous transaction expires.
        make_raw_transaction("E", 20170210, 20170310),
        make_raw_transaction("E", 20170220, 20170219, cancel=1),
        # Free trial with a sentinel expiry date.
        make_raw_transaction(
            "F", 20170201, 19700101, method=36, days=7, price=35, paid=0, auto=0
        ),
        # First billed after the cutoff.
        make_raw_transaction("G", 20170310, 20170410, file="transactions_v2.csv"),
        # Two plans purchased on the same day.
        make_raw_transaction("H", 20170210, 20170310, price=99, paid=99),
        make_raw_transaction("H", 20170210, 20170410, method=40, price=180, paid=180),
    ],
    "raw_members": [
        ("A", "1", "1", "male", "7", "20150101", "members_v3.csv"),
        ("B", "13", "100", "female", "9", "20170301", "members_v3.csv"),
        ("C", "x", "0", "", "-1", "2017", "members_v3.csv"),
        ("D", "5", "101", None, "3", "20160229", "members_v3.csv"),
        ("Z", "4", "30", "male", "4", "20140101", "members_v3.csv"),
    ],
    "raw_train": [
        *[(msno, label, "train_v2.csv") for msno, label in zip("ABCD", "0010")],
        *[(msno, "1", "train.csv") for msno in "ACE"],
    ],
    "prior_scores": [
        (msno, probability, SCORED_AT)
        for msno, probability in zip("ABCEHZ", (0.0, 0.5, 1.0, 0.8, 0.8, 0.9))
    ],
}
