"""The 1-100 risk scale and its ten bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BAND_WIDTH = 10


def risk_score(probability: Column) -> Column:
    """Map a probability in 0..1 to a score in 1..100. Rounds half to even, so 0.5 scores 50."""
    return F.rint(1 + 99 * probability).cast("smallint")


def risk_band(score: Column) -> Column:
    """Map a score to its band, from band 1 (scores 1-10) to band 10 (scores 91-100)."""
    return F.ceil(score / BAND_WIDTH).cast("int")


def band_min_score(band: Column) -> Column:
    """Return the lowest score in a band."""
    return (band - 1) * BAND_WIDTH + 1


def band_max_score(band: Column) -> Column:
    """Return the highest score in a band."""
    return band * BAND_WIDTH
