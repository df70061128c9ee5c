"""Division with a single exact rounding step, rounding half away from zero.

Double and decimal division round the result before ``round`` is applied, which can shift ties.
These functions take integers or decimals and use integer arithmetic until the final step.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Return the quotient truncated toward zero, as a bigint."""
    return F.call_function("div", numerator, F.lit(denominator))


def _round_scaled_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    half_units = integer_divide(
        numerator * (2 * 10**scale), F.when(denominator != 0, denominator)
    )
    return half_units - integer_divide(half_units, 2)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the quotient as a double with ``scale`` decimals, or null for a zero denominator."""
    return _round_scaled_ratio(numerator, denominator, scale) / float(10**scale)


def rounded_percent(part: Column, total: Column, scale: int = 2) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to ``scale`` decimals."""
    return rounded_ratio(part * 100, total, scale)


def money_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a monetary amount of type ``decimal(18,4)``."""
    units = _round_scaled_ratio(numerator, denominator, 4).cast("decimal(18,0)")
    return (units * F.lit(Decimal("0.0001"))).cast("decimal(18,4)")


def round_float_noise(value: Column) -> Column:
    """Round a double to six decimals so floating-point error does not affect equality checks."""
    # Rounding is slow, and most values are already integers.
    return F.when(value == F.rint(value), value).otherwise(F.round(value, 6))
