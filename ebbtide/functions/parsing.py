"""Parse staged string columns, given by name, into typed values.

Invalid values become null instead of raising an error.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbtide import defaults

# Index n holds the smallest number with n digits.
_MIN_VALUE_BY_DIGIT_COUNT = (
    f"array(NULL, 0, {', '.join(str(10**power) for power in range(1, 10))})"
)


def _matches_pattern_sql(column: str, cast_sql: str, pattern: str) -> str:
    """Build a SQL predicate checking that ``cast_sql`` succeeds and ``column`` matches ``pattern``.

    The pattern must accept plain digits. If the number has as many digits as the string has bytes,
    the string is all digits. This fast path avoids the much slower regex for nearly every value.
    """
    only_digits = (
        f"{cast_sql} >= get({_MIN_VALUE_BY_DIGIT_COUNT}, octet_length({column}))"
    )
    return rf"{cast_sql} IS NOT NULL AND ({only_digits} OR {column} RLIKE r'\A{pattern}\z')"


def parse_integer(column: str, sql_type: str = "int") -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces, if they fit ``sql_type``."""
    cast_sql = f"try_cast({column} AS {sql_type})"
    return F.expr(
        f"if({_matches_pattern_sql(column, cast_sql, ' *[+-]?[0-9]+ *')}, {cast_sql}, NULL)"
    )


def parse_code(column: str) -> Column:
    """Parse a category code, which must contain only ASCII digits and fit in a smallint."""
    cast_sql = f"try_cast({column} AS smallint)"
    return F.expr(
        f"if({_matches_pattern_sql(column, cast_sql, '[0-9]+')}, {cast_sql}, NULL)"
    )


def parse_age(column: str, age_range: tuple[int, int] = defaults.AGE_RANGE) -> Column:
    """Parse an age in whole years. Values outside ``age_range`` become null."""
    age = parse_code(column)
    return F.when(age.between(*age_range), age)


def parse_compact_date(column: str) -> Column:
    """Parse exactly eight ASCII digits as a valid ``yyyyMMdd`` date, from the year 1 onward."""
    cast_sql = f"try_cast({column} AS int)"
    year = f"int({cast_sql} div 10000)"
    month = f"int({cast_sql} div 100 % 100)"
    day = f"{cast_sql} % 100"
    # Unlike make_date, date addition never raises; an invalid day rolls over into another month.
    first_of_month = f"add_months(DATE'2000-01-01', ({year} - 2000) * 12 + {month} - 1)"
    parsed = f"date_add({first_of_month}, {day} - 1)"
    conditions = (
        f"octet_length({column}) = 8",
        _matches_pattern_sql(column, cast_sql, "[0-9]+"),
        f"{year} >= 1",
        f"{month} >= 1 AND {month} <= 12",
        f"{day} >= 1 AND ({day} <= 28 OR {day} = day({parsed}))",
    )
    return F.expr(f"if({' AND '.join(conditions)}, {parsed}, NULL)")


def format_compact_date(day: date) -> str:
    """Format ``day`` as ``yyyyMMdd`` for ``parse_compact_date``. The strings sort in date order."""
    return day.isoformat().replace("-", "")


def parse_flag(column: str) -> Column:
    """Return true for exactly ``1``, false for any other string, and null for null."""
    return F.col(column) == "1"


def empty_to_null(column: str) -> Column:
    """Convert empty strings to null without trimming whitespace."""
    return F.nullif(column, F.lit(""))
