"""Tests for staging source files. The edge-case values and malformed files are synthetic."""

from pathlib import Path

import pytest

from ebbtide.errors import DataError, MissingInputError
from ebbtide.jobs.staging import load_staging
from tests.comparison import assert_same_rows, collect_as_dict
from tests.samples import EXAMPLE_TABLES, write_source_files

CSV_EDGE_CASES = [
    None,
    "",
    " ",
    " a ",
    "\t",
    ",",
    '"',
    '""',
    'a"b',
    '"a',
    '",',
    "\\",
    '\\"',
    "\\N",
    "#",
]
CSV_EDGE_CASES += ["null", "NaN", "女\U0001f600", "﻿", " ", "a\x00b", "x" * 50_000]
LABELS = [("A", "1", "train.csv")]


def test_values_are_staged_exactly_as_written(warehouse, tmp_path):
    labels = [
        (left, right, "train.csv")
        for left in CSV_EDGE_CASES
        for right in CSV_EDGE_CASES
    ] + LABELS * 2
    source_dir = write_source_files(tmp_path / "in", raw_train=labels)
    counts_df = load_staging(warehouse, source_dir, only=["raw_train"])
    assert_same_rows(warehouse.read("raw_train"), labels)
    cells_per_value = 2 * len(CSV_EDGE_CASES)
    assert_same_rows(
        counts_df,
        [
            (
                "raw_train",
                "train.csv",
                len(labels),
                len(labels),
                cells_per_value,
                cells_per_value,
                True,
            ),
            ("raw_train", "train_v2.csv", 0, 0, 0, 0, True),
        ],
    )
    assert not warehouse.table("raw_members").exists()


def test_reload_with_many_input_splits_is_idempotent(warehouse, tmp_path, configure):
    source_dir = write_source_files(tmp_path / "in", **EXAMPLE_TABLES)
    load_staging(warehouse, source_dir)
    configure("spark.sql.files.maxPartitionBytes", 200)
    row_counts = collect_as_dict(
        load_staging(warehouse, source_dir), "source_file", "loaded_rows"
    )
    assert (row_counts["transactions.csv"], row_counts["transactions_v2.csv"]) == (
        11,
        3,
    )
    for table in ("raw_members", "raw_transactions", "raw_train"):
        assert_same_rows(warehouse.read(table), EXAMPLE_TABLES[table])


def test_loads_part_files_with_column_names_from_header(warehouse, tmp_path):
    (tmp_path / "plans.csv").mkdir()
    (tmp_path / "plans.csv" / "part-0").write_bytes(b'plan.id,"list price"\r\n1,99\r\n')
    (tmp_path / "plans.csv" / "part-1").write_bytes(b"plan.id,list price\n2,149")
    load_staging(warehouse, str(tmp_path), manifest={"raw_plans": ["plans.csv"]})
    staged_df = warehouse.read("raw_plans")
    assert staged_df.columns == ["plan.id", "list price", "_source_file"]
    assert_same_rows(staged_df, [("1", "99", "plans.csv"), ("2", "149", "plans.csv")])


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("", "no header"),
        ("is_churn,msno\n0,B\n", "header"),
        ("MSNO,is_churn\nB,0\n", "header"),
        ("msno,is_churn\nB\n", "too few or too many"),
        ("msno,is_churn\nB,0,\n", "too few or too many"),
        ("msno,is_churn\nB,0\n\nC,0\n", "did not load in full"),
    ],
)
def test_malformed_file_fails_load_and_leaves_table_unchanged(
    warehouse, tmp_path, content, complaint
):
    source_dir = write_source_files(tmp_path / "in", raw_train=LABELS)
    load_staging(warehouse, source_dir, only=["raw_train"])
    Path(source_dir, "train_v2.csv").write_text(content)
    with pytest.raises(DataError, match=complaint):
        load_staging(warehouse, source_dir, only=["raw_train"])
    assert_same_rows(warehouse.read("raw_train"), LABELS)


def test_missing_file_and_unknown_table_raise_errors(warehouse, tmp_path):
    with pytest.raises(MissingInputError, match="members_v3.csv"):
        load_staging(warehouse, str(tmp_path))
    with pytest.raises(ValueError, match="raw_logs"):
        load_staging(warehouse, str(tmp_path), only=["raw_logs"])
