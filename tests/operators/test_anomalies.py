"""Test billing anomaly detection and incident grouping against hand-computed values."""

from datetime import date

from ebbtide.operators.anomalies import detect_anomalous_days
from tests.comparison import assert_same_rows
from tests.samples import make_raw_transaction, make_transactions_df


def test_incidents_group_consecutive_anomalous_days(spark):
    # (day, transaction count, free count). 10 of 60 are free, so the rate must strictly exceed 0.5.
    daily_counts = [(1, 2, 2), (2, 3, 2), (4, 3, 3), (5, 4, 2), (6, 1, 1), (7, 47, 0)]
    raw_rows = [
        make_raw_transaction(
            f"{i}", 20160100 + day, 20160201, paid=149 * (i >= free_count)
        )
        for day, total_count, free_count in daily_counts
        for i in range(total_count)
    ]
    result_df = detect_anomalous_days(
        make_transactions_df(spark, *raw_rows), min_marked=2
    )
    jan_1, jan_2, jan_4 = (date(2016, 1, day) for day in (1, 2, 4))
    assert result_df.count() == 24
    assert_same_rows(
        result_df.filter("is_abnormal OR incident_start IS NOT NULL"),
        [
            ("free", jan_1, 2, 2, 1 / 6, True, jan_1, jan_2),
            ("free", jan_2, 3, 2, 1 / 6, True, jan_1, jan_2),
            ("free", jan_4, 3, 3, 1 / 6, True, jan_4, jan_4),
        ],
    )
