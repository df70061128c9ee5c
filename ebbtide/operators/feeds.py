"""Audit and parse CSV feed files, given as rows of ``file_name``, ``line_no`` and ``line_text``.

Files are accepted or rejected as a whole: one malformed line suggests the rest are unreliable.
Lines can be heavily skewed by file, so joins broadcast the stored audit when it is small enough.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions import csv_lines
from ebbtide.operators.frames import broadcast_if_small, union_by_name, sum_or_zero
from ebbtide.schemas import FEED_FIELDS, SOURCE_FILE


def _is_kind(kind: str) -> Column:
    return F.col("file_name").startswith(f"{kind}_")


def filter_by_kind(lines: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Return the lines whose file name prefix matches one of ``kinds``."""
    return lines.filter(reduce(or_, map(_is_kind, kinds)))


def audit_files(lines: DataFrame) -> DataFrame:
    """Validate the header and per-line field count of each file of a known feed kind.

    The header is the line with the lowest number, which is returned as ``header_line_no``.
    """
    line_text = F.col("line_text")
    line_no = F.col("line_no")
    line_checks = [
        F.when(
            _is_kind(kind),
            F.struct(
                F.lit(kind).alias("feed_kind"),
                csv_lines.is_header(line_text, fields).alias("is_header"),
                (~csv_lines.has_field_count(line_text, len(fields))).alias("is_flawed"),
            ),
        )
        for kind, fields in FEED_FIELDS.items()
    ]

    def first_line_flag(flag: str) -> Column:
        return F.min_by(flag, line_no)

    return (
        filter_by_kind(lines, FEED_FIELDS)
        .select("file_name", line_no, F.coalesce(*line_checks).alias("verdict"))
        .select("file_name", line_no, "verdict.*")
        .groupBy("file_name", "feed_kind")
        .agg(
            F.min(line_no).alias("header_line_no"),
            first_line_flag("is_header").alias("header_ok"),
            (F.count("*") - 1).alias("expected_rows"),
            (F.count_if("is_flawed") - first_line_flag("is_flawed").cast("long")).alias(
                "bad_rows"
            ),
        )
        .withColumn("accepted", F.col("header_ok") & (F.col("bad_rows") == 0))
    )


def get_accepted_records(lines: DataFrame, audit: DataFrame, kind: str) -> DataFrame:
    """Parse accepted ``kind`` files into string staging rows with source file and line number."""
    accepted_files = audit.filter(F.col("accepted") & (F.col("feed_kind") == kind))
    field_columns = [
        csv_lines.unquote_field(F.get("fields", position)).alias(name)
        for position, name in enumerate(FEED_FIELDS[kind])
    ]
    return (
        lines.filter(_is_kind(kind))
        .join(broadcast_if_small(accepted_files), "file_name")
        .filter("line_no > header_line_no")
        .withColumn("fields", csv_lines.split_fields(F.col("line_text")))
        .select(*field_columns, F.col("file_name").alias(SOURCE_FILE), "line_no")
    )


def get_rejected_lines(lines: DataFrame, audit: DataFrame) -> DataFrame:
    """Return all raw lines of the rejected files, including headers."""
    return lines.join(
        broadcast_if_small(audit.filter("NOT accepted")), "file_name", "left_semi"
    )


def delivery_status(
    audit: DataFrame, staged: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Return each audited file with its counts of staged rows and quarantined lines."""
    counts = (
        union_by_name(
            [
                staged.selectExpr(f"{SOURCE_FILE} AS file_name", "1 AS loaded"),
                quarantined.selectExpr("file_name", "1 AS quarantined"),
            ]
        )
        .groupBy("file_name")
        .agg(
            sum_or_zero("loaded").alias("loaded_rows"),
            sum_or_zero("quarantined").alias("quarantined_lines"),
        )
    )
    return audit.join(counts, "file_name", "left").fillna(
        0, ["loaded_rows", "quarantined_lines"]
    )


def find_row_count_mismatches(audit: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the accepted files whose staged row count differs from their data line count."""
    expected = audit.filter("accepted").select("file_name", "expected_rows")
    loaded = staged.selectExpr(f"{SOURCE_FILE} AS file_name", "1 AS loaded_rows")
    return (
        union_by_name([expected, loaded])
        .groupBy("file_name")
        .agg(
            *[
                sum_or_zero(name).alias(name)
                for name in ("expected_rows", "loaded_rows")
            ]
        )
        .filter("loaded_rows <> expected_rows")
    )
