"""Test that per-account aggregation covers all rows and reduces skewed keys before the shuffle."""

from ebbtide.operators.accounts import per_account
from tests.comparison import collect_as_dict
from tests.scans import capture_stage_metrics


def test_skewed_accounts_are_fully_counted_without_shuffling_their_rows(spark):
    msno_expr = (
        "CASE WHEN id < 3000 THEN string(id div 3) WHEN id < 9000 THEN 'reseller' END"
    )
    skewed_df = spark.range(12_000).selectExpr(f"{msno_expr} AS msno")
    with capture_stage_metrics(spark) as stages:
        counts_df = per_account(
            skewed_df, lambda df: df.groupBy("msno").count(), rows_per_task=2000
        )
        counts = collect_as_dict(counts_df, "msno", "count")
    assert counts == {str(i): 3 for i in range(1000)} | {"reseller": 6000, None: 3000}
    assert max(stage.shuffleWriteRecords() for stage in stages) == 3000
