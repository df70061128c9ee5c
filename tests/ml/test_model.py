"""Test the default-size churn model on held-out data."""

from datetime import timedelta

import pytest

from ebbtide.defaults import CUTOFF, PREVIOUS_CUTOFF
from ebbtide.jobs.scoring import backtest
from ebbtide.ml import evaluation
from ebbtide.plans.lineage import Lineage
from ebbtide.session import checkpoint
from tests.comparison import get_single_row


@pytest.fixture(scope="module")
def data(spark, large_dir):
    return Lineage(spark, large_dir)


@pytest.fixture(scope="module")
def features(data):
    return checkpoint(data.features)


def test_next_month_backtest_meets_minimum_roc_auc(data):
    window_starts = [cutoff + timedelta(days=1) for cutoff in (PREVIOUS_CUTOFF, CUTOFF)]
    predictions = backtest(checkpoint(data.window_features), *window_starts)
    assert (
        get_single_row(evaluation.compute_ranking_metrics(predictions)).roc_auc >= 0.75
    )
