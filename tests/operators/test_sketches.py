"""Test sketch estimates against exact counts and ranks."""

import math
from collections import Counter

import pytest

from ebbtide.functions.dates import explode_periods, month_start
from ebbtide.operators import sketches, subscriptions
from ebbtide.plans import features, profiling, revenue
from ebbtide.plans.lineage import Lineage
from ebbtide.schemas import NUMERIC_INPUTS, TRANSACTION_FIELDS


@pytest.fixture(params=["medium_dir", "messy_dir", "empty_dir"])
def data(request, spark):
    return Lineage(spark, request.getfixturevalue(request.param))


def assert_frequent_values(result_df, source_df, columns):
    table = source_df.toArrow()
    total = table.num_rows
    exact_counts = Counter(
        (name, value.as_py()) for name in columns for value in table[name].drop_null()
    )
    estimates = {}
    for name, value, estimate, total_rows in result_df.collect():
        assert total_rows == total and (name, value) not in estimates
        assert exact_counts[name, value] >= 0.0005 * total
        assert abs(estimate - exact_counts[name, value]) <= 0.00025 * total
        estimates[name, value] = estimate
    assert {
        key for key, count in exact_counts.items() if count >= 0.001 * total
    } <= set(estimates)


def assert_quantiles(result_df, source_df, columns):
    table = source_df.toArrow()
    values = {name: sorted(table[name].drop_null().to_pylist()) for name in columns}
    quantiles = result_df.collect()
    assert len(quantiles) == len(columns) * len(sketches.PERCENTILES)
    for name, pct, count, estimate in quantiles:
        assert count == len(values[name]) and (estimate is None) == (count == 0)
        if count:
            min_rank = max(math.floor(count * (pct - 0.5) / 100), 1)
            max_rank = min(math.ceil(count * (pct + 0.5) / 100), count)
            assert (
                values[name][min_rank - 1] - 1e-6
                <= estimate
                <= values[name][max_rank - 1] + 1e-6
            )


def test_approx_active_customers_are_within_five_percent(spark, data):
    months = subscriptions.explode_interval_months(
        subscriptions.compute_subscription_coverage(data.value)
    )
    periods = explode_periods(
        month_start("month_index"), ("month", "quarter", "year", "total")
    )
    active_df = months.select("msno", periods).distinct()
    counts_df = active_df.groupBy("period_level", "period_start").count()
    exact_counts = {row[:2]: row[2] for row in counts_df.collect()}
    estimates = revenue.approx_active_customers(spark, data.data_dir).collect()
    assert {row[:2]: row[2] for row in estimates} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_feature_quantile_rank_error_is_within_half_a_percent(spark, data):
    result_df = features.approx_feature_quantiles(spark, data.data_dir)
    assert_quantiles(result_df, data.features, NUMERIC_INPUTS)


def test_finds_all_frequent_transaction_values(spark, data):
    result_df = profiling.approx_frequent_values(spark, data.data_dir)
    assert_frequent_values(result_df, data.raw_transactions, TRANSACTION_FIELDS)


def test_error_bounds_hold_when_sketch_capacity_is_exceeded(spark):
    df = spark.range(400_000, numPartitions=11).selectExpr(
        """CASE WHEN id % 1000 = 0 THEN 'just frequent' WHEN id % 2100 = 1 THEN 'just too rare'
                WHEN id % 3 = 0 THEN 'dominant' WHEN id % 50 <> 2 THEN string(id) END AS text""",
        "string(NULL) AS nothing",
        "if(id % 3 = 0, 0, hash(id)) AS number",
    )
    string_columns = ["text", "nothing"]
    assert_frequent_values(
        sketches.find_frequent_values(df, string_columns), df, string_columns
    )
    assert_quantiles(sketches.approx_quantiles(df, ["number"]), df, ["number"])
