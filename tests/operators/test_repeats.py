"""Test that packing events for the deduplication shuffle is lossless and collision-free."""

from datetime import date
from itertools import product

import pytest

from ebbtide.operators import repeats
from tests.comparison import assert_same_rows, get_single_row
from tests.samples import make_df

SCHEMA = (
    "msno string, payment_method_id smallint, payment_plan_days smallint, plan_list_price int, "
    "actual_amount_paid int, is_auto_renew boolean, is_cancel boolean, transaction_date date, "
    "stated_expire_date date"
)
SMALLINT_VALUES = (None, -(2**15), 2**15 - 1)
INT_VALUES = (None, -(2**31), 0, 2**31 - 1)
FLAGS = (None, False, True)
DATES = (None, date(1, 1, 1), date(9999, 12, 30), date(9999, 12, 31))
# Synthetic events covering the boundary values of each data type.
EVENTS = list(
    product(
        "A",
        SMALLINT_VALUES,
        SMALLINT_VALUES,
        INT_VALUES,
        INT_VALUES,
        FLAGS,
        FLAGS,
        DATES,
        DATES,
    )
)


@pytest.fixture(scope="module")
def typed(spark):
    return make_df(spark, SCHEMA, EVENTS + EVENTS[::3])


def test_deduplicate_and_cluster_by_plan_returns_distinct_events_with_row_counts(typed):
    events = repeats.deduplicate_and_cluster_by_plan(typed)
    assert events.drop("staged_rows").dtypes == typed.dtypes
    assert_same_rows(events.drop("staged_rows"), EVENTS)
    assert get_single_row(events.selectExpr("sum(staged_rows)"))[0] == typed.count()


def test_deduplicate_events_preserves_types_and_values(typed):
    events = repeats.deduplicate_events(typed)
    assert events.dtypes == typed.dtypes
    assert_same_rows(events, EVENTS)
