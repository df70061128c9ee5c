"""Test that a lookup table is broadcast only if its total size is within the threshold."""

import pytest

from ebbtide.operators.frames import broadcast_if_small


@pytest.mark.parametrize(
    "bulk",
    [
        "repeat('x', 1000)",
        "binary(repeat('x', 1000))",
        "array_repeat(0L, 125)",
        "named_struct('inner', repeat('x', 1000))",
        "map_from_arrays(sequence(1L, 50L), array_repeat(named_struct('a', 0L, 'b', 0L), 50))",
    ],
)
def test_size_estimate_includes_variable_length_and_nested_columns(spark, bulk):
    lookup = spark.range(11).selectExpr("id", f"if(id > 0, {bulk}, NULL) AS `bulk.y`")
    assert broadcast_if_small(lookup, max_bytes=10_000) is lookup
    assert broadcast_if_small(lookup, max_bytes=20_000) is not lookup
