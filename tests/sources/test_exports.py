"""Tests for the mart and snapshot exports consumed by downstream tools."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ebbtide.errors import DataError, MissingInputError
from ebbtide.schemas import MART_SCHEMAS
from ebbtide.sources import exports
from tests.comparison import assert_same_rows
from tests.samples import make_df


def test_write_mart_overwrites_with_single_sorted_csv(spark, tmp_path):
    monthly_rows = [
        (date(2017, 2, 1), 2, 275415087.0, 0.5, -12.0, None),
        (date(2017, 1, 1), 1, 149.0, 128.04, None, None),
    ]
    for rows in (monthly_rows * 3, monthly_rows):
        mart_df = make_df(spark, MART_SCHEMAS["mrr_monthly"], rows).repartition(3)
        exports.write_mart(mart_df, str(tmp_path), "mrr_monthly", [F.asc("month")])
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["mrr_monthly.csv"]
    assert (tmp_path / "mrr_monthly.csv").read_text().splitlines() == [
        "month,active_customers,mrr,arpu,mrr_mom_change,mrr_mom_pct",
        "2017-01-01,1,149.0,128.04,,",
        "2017-02-01,2,275415087.0,0.5,-12.0,",
    ]


@pytest.mark.parametrize(
    "segments", [[], [None, "", " a ", 'b,"c"', "d\ne", "f\\", "女", "#"]]
)
def test_mart_round_trips_with_empty_strings_as_null(spark, tmp_path, segments):
    rows = [("gender", segment, 3, 1, 1 / 3) for segment in segments]
    mart_df = make_df(spark, MART_SCHEMAS["churn_by_segment"], rows)
    exports.write_mart(mart_df, str(tmp_path), "churn_by_segment", [F.asc("segment")])
    assert_same_rows(
        exports.read_mart(spark, str(tmp_path), "churn_by_segment"),
        [
            (dimension, segment or None, *metrics)
            for dimension, segment, *metrics in rows
        ],
    )


def test_read_mart_maps_columns_by_header_and_nulls_invalid_values(spark, tmp_path):
    # Synthetic file with reordered columns and values that do not match the schema.
    (tmp_path / "cohort_retention.csv").write_text(
        "retention_pct,cohort_size,active_customers,month_offset,cohort_month\n"
        "50.0,4,2,1,2016-01-01\n"
        "half,,2.5,3000000000,2016-02-30\n"
    )
    assert_same_rows(
        exports.read_mart(spark, str(tmp_path), "cohort_retention"),
        [(date(2016, 1, 1), 1, 2, 4, 50.0), (None,) * 5],
    )


def test_read_mart_raises_on_missing_file_or_column(spark, tmp_path):
    with pytest.raises(MissingInputError):
        exports.read_mart(spark, str(tmp_path), "metrics")
    (tmp_path / "metrics.csv").write_text("as_of_date,mrr\n")
    with pytest.raises(DataError, match="arpu"):
        exports.read_mart(spark, str(tmp_path), "metrics")


def test_snapshot_overwrite_preserves_unrelated_files(example, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    exports.write_customer_snapshot(example.customers.repartition(4), str(tmp_path))
    filtered_df = example.customers.filter("msno <> 'A'")
    assert_same_rows(
        exports.write_customer_snapshot(filtered_df, str(tmp_path)), filtered_df
    )
    assert (tmp_path / "notes.txt").exists()
