"""Test reports and customer lists derived from churn risk scores."""

import pytest

from ebbtide.operators import dashboard, risk
from ebbtide.session import checkpoint
from tests.comparison import assert_same_rows, get_single_row


def test_revenue_at_risk_includes_active_scored_customers(example):
    assert_same_rows(
        risk.compute_revenue_at_risk(example.scores, example.active),
        [(1, 1, 1, 149.0, 0.0), (5, 41, 1, 133.0, 67.0), (8, 71, 2, 329.0, 263.0)],
    )


def test_score_of_80_is_high_risk_on_page_but_not_on_dashboard(example):
    page = risk.high_risk_page(example.scores, example.features)
    assert [row[:2] for row in page.collect()] == [("C", 100), ("E", 80), ("H", 80)]
    measures = get_single_row(
        dashboard.compute_high_risk_measures(
            risk.compute_risk_distribution(example.scores)
        )
    )
    assert tuple(measures) == pytest.approx((6, 2, 1 / 3, 0.95))


def test_pagination_is_consistent_across_max_top_rows_threshold(messy):
    features = checkpoint(messy.features)
    all_rows = risk.high_risk_page(
        messy.scores, features, min_score=1, limit=500
    ).collect()
    pages = [
        risk.high_risk_page(
            messy.scores, features, 1, 45, offset, max_top_rows=90
        ).collect()
        for offset in (0, 45, 90, 135)
    ]
    assert [row for page in pages for row in page] == all_rows
    assert pages[2] and not pages[3]
    assert all_rows == sorted(all_rows, key=lambda row: (-row.churn_prob, row.msno))


@pytest.mark.parametrize(
    "argument",
    [
        {"min_score": 0},
        {"min_score": 101},
        {"limit": 0},
        {"limit": 501},
        {"offset": -1},
    ],
)
def test_high_risk_page_rejects_out_of_range_arguments(example, argument):
    with pytest.raises(ValueError, match=next(iter(argument))):
        risk.high_risk_page(example.scores, example.features, **argument)


def test_profile_lookup_requires_features_and_exact_id_but_not_score(example):
    def lookup(msno):
        return risk.get_customer_profiles(
            example.features, example.scores, msno
        ).collect()

    assert [row.risk_score for row in lookup("B") + lookup("D")] == [50, None]
    assert lookup("b") == lookup("Z") == []
