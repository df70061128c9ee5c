"""Test rounding functions against exact fraction arithmetic."""

import math
from decimal import Decimal
from fractions import Fraction
from itertools import product

from pyspark.sql import functions as F

from ebbtide.functions.rounding import money_ratio, rounded_ratio
from ebbtide.functions.scores import (
    band_max_score,
    band_min_score,
    risk_band,
    risk_score,
)
from tests.comparison import collect_as_dict
from tests.samples import make_df


def round_half_away_from_zero(quotient: Fraction, scale: int) -> Decimal:
    unscaled = math.floor(abs(quotient) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if quotient >= 0 else -unscaled).scaleb(-scale)


def test_ratios_are_rounded_once_half_away_from_zero(spark):
    numerators = [*range(-40, 210), 30 * (2**31 - 1), -30 * 2**31]
    pairs = product(numerators, [-200, 1, 3, 7, 8, 32, 64, 200, 410, 20_000, 32767])
    numerator_col = F.col("top")
    denominator_col = F.col("bottom")
    ratios_df = make_df(spark, "top long, bottom long", pairs).select(
        numerator_col,
        denominator_col,
        money_ratio(numerator_col, denominator_col),
        rounded_ratio(numerator_col, denominator_col, 2),
    )
    for numerator, denominator, amount, ratio in ratios_df.collect():
        assert amount == round_half_away_from_zero(Fraction(numerator, denominator), 4)
        assert ratio == float(
            round_half_away_from_zero(Fraction(numerator, denominator), 2)
        )


def test_rounded_ratio_avoids_overflow_and_returns_null_for_zero_divisor(spark):
    totals = [(Decimal("1005" + "0" * 17), 10**18), (Decimal(1), 0), (Decimal(1), None)]
    totals_df = make_df(spark, "total decimal(38,4), n long", totals)
    means_df = totals_df.withColumn(
        "mean", rounded_ratio(F.col("total"), F.col("n"), 0)
    )
    assert collect_as_dict(means_df, "n", "mean") == {
        10**18: 101.0,
        0: None,
        None: None,
    }


def test_risk_scores_round_half_to_even_and_fall_in_bands_of_ten(spark):
    probabilities = [(step / 1980,) for step in range(1981)]
    score_col = risk_score(F.col("p"))
    band_bounds = band_min_score(risk_band(score_col)), band_max_score(
        risk_band(score_col)
    )
    scores_df = make_df(spark, "p double", probabilities).select(
        "p", score_col, *band_bounds
    )
    for probability, score, min_score, max_score in scores_df.collect():
        assert score == round(1 + 99 * probability)
        assert (
            min_score <= score <= max_score
            and min_score % 10 == 1
            and max_score == min_score + 9
        )
