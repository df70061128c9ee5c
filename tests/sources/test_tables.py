"""Tests for atomic writes to versioned tables."""

from datetime import date

import pytest

from ebbtide.errors import DataError, MissingInputError
from ebbtide.sources.tables import Table
from tests.comparison import assert_same_rows
from tests.faults import fail_before_commit
from tests.samples import make_df


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, "id string, amount int", records)


@pytest.fixture
def keyed(spark, tmp_path):
    return Table(spark, f"{tmp_path}/keyed", key=["id"], max_upserts=4)


@pytest.fixture
def log(spark, tmp_path):
    return Table(spark, f"file://{tmp_path}/log")


def test_unwritten_table_does_not_exist_and_raises_on_read(keyed):
    assert not keyed.exists() and keyed.notes() == {}
    with pytest.raises(MissingInputError):
        keyed.read()


def test_uncommitted_writes_leave_table_unchanged(keyed, rows):
    keyed.replace(rows(("a", 1)))
    with pytest.raises(Exception, match="broken row"):
        keyed.replace(
            rows(("b", 2)).selectExpr("id", "int(raise_error('broken row')) AS amount")
        )
    with pytest.raises(DataError), keyed.replacing(rows(("c", 3))):
        raise DataError("refused")
    with fail_before_commit("keyed"):
        keyed.upsert(rows(("a", 4)))
    keyed.upsert(rows(("e", 5)))
    assert_same_rows(keyed.read(), [("a", 1), ("e", 5)])


def test_reader_keeps_snapshot_after_table_is_replaced(keyed, rows):
    keyed.replace(rows(("a", 1)))
    snapshot_df = keyed.read()
    keyed.replace(snapshot_df.selectExpr("id", "amount + 1 AS amount"))
    assert_same_rows(snapshot_df, [("a", 1)])
    assert_same_rows(keyed.read(), [("a", 2)])
    assert keyed.superseded() == [keyed.location(1)]


def test_upsert_replaces_or_deletes_all_rows_for_matching_keys(keyed, rows):
    keyed.upsert(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    keyed.upsert(rows(("a", 5), ("d", 6), ("e", 7)))
    keyed.upsert(rows(("d", 8), ("d", 9)), clearing=rows(("b", 0), ("d", 0), ("e", 0)))
    assert_same_rows(
        keyed.read(flag_changes_as="changed"),
        [("a", 5, True), ("c", 4, False), ("d", 8, True), ("d", 9, True)],
    )


def test_repeated_upserts_are_compacted_into_one_version(keyed, rows):
    for step in range(5):
        keyed.upsert(rows(("latest", step), (str(step), step)), notes={"step": step})
    assert len(keyed.versions()) == 1 and keyed.notes() == {"step": 4}
    assert_same_rows(
        keyed.read(), [("latest", 4), *[(str(step), step) for step in range(5)]]
    )


def test_appended_rows_can_be_read_by_version(log, rows):
    for amount in (1, 2, 3):
        log.append(rows(("a", amount)))
    assert_same_rows(log.read(until=2), [("a", 1), ("a", 2)])
    assert_same_rows(log.read_appended(after=1, until=3), [("a", 2), ("a", 3)])


def test_read_days_filters_by_date_once_table_is_partitioned(spark, log):
    days = [
        date(2016, 1, 31),
        date(2016, 2, 1),
        date(2016, 2, 2),
        None,
        date(1582, 10, 10),
    ]
    log.append(make_df(spark, "number int, day date", enumerate(days)))
    partitioned_table = Table(spark, log.path, dated_by="day")
    with pytest.raises(DataError, match="compact it once"):
        partitioned_table.read_days(days)
    partitioned_table.compact()
    for indices in ([], [1], [0, 3], [2, 4]):
        result_df = partitioned_table.read_days([days[i] for i in indices])
        assert_same_rows(result_df.select("number"), zip(indices))


def test_append_rejects_keyed_table_and_upsert_requires_key(keyed, log, rows):
    with pytest.raises(ValueError, match="has a key"):
        keyed.append(rows())
    with pytest.raises(ValueError, match="has no key"):
        log.upsert(rows())
