"""Test distributed ranking, and compare running totals with standard window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ebbtide.operators.ordering import with_rank, with_running_totals
from tests.comparison import assert_same_rows
from tests.samples import make_df


@pytest.fixture
def rows(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(3)
    groups = ["large"] * 20 + ["small", None]
    values = [
        (rng.choice(groups), rng.choice([None, 1, 2]), n, n % 7) for n in range(2000)
    ]
    return make_df(spark, "grp string, score int, id int, amount int", values)


@pytest.mark.parametrize("by", [[], ["grp"]])
def test_running_totals_match_window_sums_across_partitions(rows, by):
    order_by = [F.desc("score"), "id"]
    window = Window.partitionBy(*by)
    assert_same_rows(
        with_running_totals(rows, {"amount": F.col("amount")}, order_by, by),
        rows.select(
            "*",
            F.sum("amount").over(window.orderBy(*order_by)),
            F.sum("amount").over(window),
        ),
    )


def test_ranking_distributes_skewed_group_across_partitions(rows):
    ranked_df = with_rank(rows, ["score", "id"], ["grp"])
    partition_sizes = (
        ranked_df.groupBy(F.spark_partition_id()).agg(F.count("rank")).collect()
    )
    assert max(size for _, size in partition_sizes) < 2000 / 4


def test_ranking_empty_input_returns_no_rows(rows):
    assert with_rank(rows.limit(0), ["id"]).collect() == []
