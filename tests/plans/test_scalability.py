"""Query plan scalability tests for skewed keys and heavily duplicated rows."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.plans import (
    cleaning,
    dashboard,
    features,
    labels,
    profiling,
    retention,
    revenue,
    risk,
)
from ebbtide.plans.lineage import Lineage
from tests.samples import SCORED_AT, make_raw_transaction, write_tables
from tests.scans import capture_file_scans

ROWS_PER_THIRD = 20_000


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write equal parts regular rows, distinct rows for one hot key, and duplicates of one row."""

    def make_monthly_transaction(msno, index, **amounts):
        day = 20161201 + index % 28
        return make_raw_transaction(
            msno, day, day + 9100, cancel=int(index % 5 == 0), **amounts
        )

    indices = range(ROWS_PER_THIRD)
    regular_rows = [make_monthly_transaction(f"account{i // 3}", i) for i in indices]
    hot_rows = [
        make_monthly_transaction("reseller", i, paid=i * 7919 % 100_003)
        for i in indices
    ]
    return write_tables(
        tmp_path_factory.mktemp("skewed"),
        raw_transactions=regular_rows + hot_rows + regular_rows[:1] * ROWS_PER_THIRD,
        raw_train=[("reseller", "0", "train_v2.csv")],
        prior_scores=[("reseller", 0.5, SCORED_AT)],
    )


@pytest.fixture(autouse=True)
def many_partitions_and_no_broadcasts(configure):
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def walk_executed_plan(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from walk_executed_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from walk_executed_plan(node.plan())
    for i in range(node.children().size()):
        yield from walk_executed_plan(node.children().apply(i))


def execute_and_get_plan_nodes(df: DataFrame) -> list:
    df.collect()
    return list(walk_executed_plan(df._jdf.queryExecution().executedPlan()))


def max_shuffle_partition_fraction(nodes: list) -> float:
    """Return the largest shuffle partition's size as a fraction of the largest shuffle's size."""
    map_stats = [
        node.mapStats() for node in nodes if node.nodeName() == "ShuffleQueryStage"
    ]
    shuffles = [
        list(stats.get().bytesByPartitionId())
        for stats in map_stats
        if stats.isDefined()
    ]
    return max(map(max, shuffles)) / max(map(sum, shuffles))


def test_naive_window_by_account_causes_partition_skew(spark, skewed_dir):
    next_date = F.lead("transaction_date").over(
        Window.partitionBy("msno").orderBy("monthly_value")
    )
    assert (
        max_shuffle_partition_fraction(
            execute_and_get_plan_nodes(
                Lineage(spark, skewed_dir).value.select("*", next_date)
            )
        )
        > 0.3
    )


@pytest.mark.parametrize(
    "query",
    [
        features.billing_behaviour_features,
        features.preferred_payment_method,
        labels.expiry_histogram,
        labels.renewal_gap_labels,
        profiling.column_profile,
        profiling.duplicate_profile,
        profiling.orphan_accounts,
        profiling.plan_rate_profile,
        retention.cancellation_winback_rates,
        retention.cohort_realized_value,
        retention.cohort_retention,
        retention.plan_switches,
        retention.subscription_spells,
        revenue.daily_mrr_series,
        revenue.mrr_monthly,
        revenue.mrr_movements,
        revenue.subscription_coverage,
        risk.revenue_at_risk,
    ],
)
def test_plan_avoids_skew_cross_joins_and_python_udfs(spark, skewed_dir, query):
    nodes = execute_and_get_plan_nodes(query(spark, skewed_dir))
    assert max_shuffle_partition_fraction(nodes) < 0.1
    node_names = " ".join(node.nodeName() for node in nodes)
    assert not any(
        operator in node_names for operator in ("Cartesian", "NestedLoop", "Python")
    )


@pytest.mark.parametrize(
    "query",
    [
        labels.renewal_gap_labels,
        revenue.active_subscriptions,
        revenue.daily_mrr_series,
        revenue.mrr_monthly,
    ],
)
def test_latest_event_queries_avoid_sort_aggregate(spark, skewed_dir, capsys, query):
    query(spark, skewed_dir).explain()
    assert "SortAggregate" not in capsys.readouterr().out


def test_scan_pushes_down_cutoff_filters_and_prunes_columns(spark, skewed_dir, capsys):
    revenue.active_subscriptions(spark, skewed_dir).explain("formatted")
    details = dict(
        line.partition(": ")[::2] for line in capsys.readouterr().out.splitlines()
    )
    assert "LessThanOrEqual(transaction_date,20170228)" in details["PushedFilters"]
    assert "GreaterThan(membership_expire_date,20170228)" in details["PushedFilters"]
    assert "is_cancel" not in details["ReadSchema"]


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (cleaning.clean_and_validate, 2),
        (dashboard.dashboard_chart_series, 1),
        (dashboard.reporting_calendar, 1),
    ],
)
def test_plan_avoids_redundant_transaction_scans(spark, example, query, scans):
    with capture_file_scans(spark) as get_file_counts:
        query(spark, example.data_dir).collect()
    assert len(get_file_counts("/raw_transactions")) == scans
