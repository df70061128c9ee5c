"""Test that the daily job logs the same metrics regardless of batching, reruns or failures."""

from datetime import date

import pytest

from ebbtide.defaults import SOURCE_FILES
from ebbtide.jobs import cleaning, daily, deliveries
from ebbtide.plans.deliveries import daily_delivery_refresh
from ebbtide.schemas import MEMBER_FIELDS, TRANSACTION_FIELDS
from tests.comparison import assert_same_rows, collect_as_dict
from tests.faults import fail_before_commit
from tests.samples import (
    EXAMPLE_TABLES,
    make_raw_transaction,
    make_delivery,
    make_df,
    make_transactions_df,
    write_tables,
)
from tests.scans import capture_file_scans


def make_transactions_delivery(day: int, *rows: tuple) -> list[tuple]:
    return make_delivery(
        f"transactions_{day}_s01.csv", TRANSACTION_FIELDS, *(row[:-1] for row in rows)
    )


def make_members_delivery(day: int, *member_cities: tuple[str, str]) -> list[tuple]:
    records = [
        (msno, city, "1", "male", "7", "20150101") for msno, city in member_cities
    ]
    return make_delivery(f"members_{day}_s01.csv", MEMBER_FIELDS, *records)


NEW_CUSTOMER_TRANSACTION = make_raw_transaction("N", 20170401, 20170501, paid=100)
# Synthetic deliveries with resent, duplicate, missing-ID, unparseable and late transactions.
FIRST_DAY_LINES = [
    *make_transactions_delivery(
        20170401,
        NEW_CUSTOMER_TRANSACTION,
        NEW_CUSTOMER_TRANSACTION,
        make_raw_transaction("A", 20170315, 20170415),
        make_raw_transaction("", 20170401, None),
    ),
    *make_members_delivery(20170401, ("A", "9"), ("A", "1"), ("N", "2")),
]
LATER_DAYS_LINES = [
    *make_transactions_delivery(
        20170402,
        NEW_CUSTOMER_TRANSACTION,
        make_raw_transaction("C", 20170325, 20170425, paid=50),
        make_raw_transaction("X", "soon", None),
    ),
    *make_delivery("transactions_20170402_s02.csv", "wrong,header"),
    *make_members_delivery(20170412, ("N", "2"), ("A", "3"), ("B", "4")),
    *make_transactions_delivery(
        20170431, make_raw_transaction("Y", 20170401, 20170501)
    ),
]
# In April, A and G pay 149 a month, B 133.3333 and H 180; G's and H's plans end on the 10th.
EXPECTED_DAILY_LOG = [
    (date(2017, 4, 1), 2, 0, 1, 1, 2, 1, 9, 5, 711.0, 142.27),
    (date(2017, 4, 2), 1, 1, 1, 1, 1, 0, 9, 6, 761.0, 126.89),
    (date(2017, 4, 12), 1, 0, 0, 0, 0, 2, 9, 4, 432.0, 108.08),
]


@pytest.mark.parametrize(
    ("lines", "log"),
    [(FIRST_DAY_LINES + LATER_DAYS_LINES, EXPECTED_DAILY_LOG), ([], [])],
)
def test_processes_all_days_in_one_batch(spark, tmp_path, lines, log):
    data_dir = write_tables(tmp_path, **EXAMPLE_TABLES, feed_lines=lines)
    assert_same_rows(daily_delivery_refresh(spark, data_dir), log)


def test_rerun_completes_merged_but_unlogged_day_before_next_day(warehouse, example):
    def run_daily_job(lines):
        return daily.apply_delivery_days(job, make_df(job.spark, "feed_lines", lines))

    job = warehouse.with_inputs(**example.inputs(*SOURCE_FILES))
    cleaning.build_customers(job)
    cleaning.build_transactions(job)
    with fail_before_commit("delivery_log"):
        run_daily_job(FIRST_DAY_LINES)
    run_daily_job(FIRST_DAY_LINES + LATER_DAYS_LINES)
    assert_same_rows(
        run_daily_job(FIRST_DAY_LINES + LATER_DAYS_LINES), EXPECTED_DAILY_LOG
    )
    assert collect_as_dict(job.read("business_metrics"), "as_of_date", "mrr") == {
        row[0]: row[-2] for row in EXPECTED_DAILY_LOG
    }
    tables = (
        "transactions",
        "customers",
        "rejected_feed_transactions",
        "feed_quarantine",
    )
    assert [job.read(name).count() for name in tables] == [15, 9, 2, 1]


def test_full_transaction_history_is_scanned_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, **EXAMPLE_TABLES, feed_lines=FIRST_DAY_LINES + LATER_DAYS_LINES
    )
    with capture_file_scans(spark) as files_read:
        daily_delivery_refresh(spark, data_dir)
    # Expect three scans: the delivered months, the full history for revenue, and the appended rows.
    delivered_month_files, history_files, appended_files = files_read("/transactions/")
    assert max(delivered_month_files, appended_files) < history_files


@pytest.mark.parametrize("staged_earlier", [False, True])
def test_transactions_with_nulls_are_deduplicated_regardless_of_staging_run(
    warehouse, example, staged_earlier
):
    # Synthetic duplicate transactions with null dates or a null payment.
    rows_with_nulls = [
        make_raw_transaction("P", None, None),
        make_raw_transaction("Q", 20170401, 20170501, paid=None),
    ] * 2
    lines_with_nulls = make_delivery(
        "transactions_20170401_s00.csv",
        TRANSACTION_FIELDS,
        *(row[:-1] for row in rows_with_nulls),
    )
    lines = make_transactions_delivery(20170401, NEW_CUSTOMER_TRANSACTION)
    job = warehouse.with_inputs(**example.inputs(*SOURCE_FILES))
    cleaning.build_clean_tables(job)
    if staged_earlier:
        deliveries.stage_deliveries(
            job, make_df(job.spark, "feed_lines", lines_with_nulls)
        )
    else:
        lines += lines_with_nulls
    daily.apply_delivery_days(job, make_df(job.spark, "feed_lines", lines))
    all_transactions = [
        *EXAMPLE_TABLES["raw_transactions"],
        NEW_CUSTOMER_TRANSACTION,
        *rows_with_nulls,
    ]
    assert_same_rows(
        job.read("transactions"), make_transactions_df(job.spark, *all_transactions)
    )
    assert_same_rows(
        job.read("customers").select("msno"),
        list({row[:1] for row in all_transactions}),
    )
