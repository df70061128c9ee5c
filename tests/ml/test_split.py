"""Test the stratified split."""

from collections import Counter

import pytest
from ebbtide.plans import features
from tests.comparison import collect_as_dict

SPLIT_FRACTIONS = {"fit": 0.6, "calibration": 0.2, "test": 0.2}


def customers(spark, num_churned, num_retained):
    label_expr = f"CASE WHEN id < {num_churned} THEN true WHEN id < {num_churned + num_retained} THEN false END"
    with_unlabeled = spark.range(num_churned + num_retained + 5)
    return with_unlabeled.selectExpr("string(id) AS msno", f"{label_expr} AS is_churn")


def assert_stratified_and_balanced(split_df, class_sizes):
    rows = split_df.collect()
    assert Counter(row.is_churn for row in rows) == class_sizes
    fit_rows = [row for row in rows if row.split_name == "fit"]
    assert all((row.class_weight is None) == (row.split_name != "fit") for row in rows)
    for label, size in class_sizes.items():
        split_sizes = Counter(row.split_name for row in rows if row.is_churn == label)
        assert all(
            abs(split_sizes[name] - fraction * size) <= 1
            for name, fraction in SPLIT_FRACTIONS.items()
        )
        total_weight = sum(
            row.class_weight for row in fit_rows if row.is_churn == label
        )
        assert total_weight == pytest.approx(len(fit_rows) / 2)


def test_stratified_split_includes_all_labeled_customers(spark, messy):
    labels = collect_as_dict(
        messy.features.filter("is_churn IS NOT NULL"), "msno", "is_churn"
    )
    split_df = features.stratified_split(spark, messy.data_dir)
    assert_stratified_and_balanced(split_df, Counter(labels.values()))
