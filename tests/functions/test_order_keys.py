"""Test that a packed sort key has the same ordering as a struct of its columns."""

from datetime import date
from decimal import Decimal
from itertools import product

import pytest

from ebbtide.functions.order_keys import build_sort_key
from tests.samples import make_df

MAX_MONEY_AMOUNT = Decimal("99999999999999.9999")
SORTED_VALUES_BY_TYPE = {
    "boolean": [None, False, True],
    "smallint": [None, -(2**15), 0, 2**15 - 1],
    "int": [None, -(2**31), 0, 1, 2**31 - 1],
    "date": [None, date.min, date(2017, 1, 1), date(2017, 1, 2), date.max],
    "decimal(18,4)": [
        None,
        -MAX_MONEY_AMOUNT,
        Decimal(0),
        Decimal("0.0001"),
        MAX_MONEY_AMOUNT,
    ],
}


def make_combinations_df(spark, *types):
    schema = ", ".join(f"c{index} {sql_type}" for index, sql_type in enumerate(types))
    return make_df(
        spark, schema, product(*[SORTED_VALUES_BY_TYPE[sql_type] for sql_type in types])
    )


@pytest.mark.parametrize(
    "types",
    [
        ("date",),
        ("date", "date", "decimal(18,4)"),
        ("date", "boolean", "int", "smallint", "smallint", "boolean"),
    ],
)
def test_sort_keys_strictly_increase_across_nulls_and_boundary_values(spark, types):
    df = make_combinations_df(spark, *types)
    keys = [key for (key,) in df.select(build_sort_key(df, df.columns)).collect()]
    assert keys == sorted(set(keys))


def test_rejects_unsupported_types_and_oversized_keys(spark):
    with pytest.raises(TypeError, match="name is string"):
        build_sort_key(make_df(spark, "name string", []), ["name"])
    with pytest.raises(ValueError, match="do not fit"):
        build_sort_key(make_combinations_df(spark, "int"), ["c0"] * 4)
