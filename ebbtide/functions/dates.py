"""Date arithmetic that does not depend on the session's time zone or locale."""

import calendar
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_index(day: Column | str | date) -> Column:
    """Return the number of months since January 1970, so month ranges become integer ranges."""
    day = F.lit(day) if isinstance(day, date) else day
    return (F.year(day) - 1970) * 12 + F.month(day) - 1


def month_start(index: Column | str) -> Column:
    """Return the first day of the month for a ``month_index`` value."""
    return F.add_months(F.expr("DATE'1970-01-01'"), index)


def explode_months(start: Column, end: Column, within: tuple[date, date]) -> Column:
    """Explode into one row per ``month_index`` from ``start`` to ``end``, clipped to ``within``."""
    start = F.greatest(start, month_index(within[0]))
    end = F.least(end, month_index(within[1]))
    return F.explode(F.when(start <= end, F.sequence(start, end))).alias("month_index")


def month_ends(start: date, end: date) -> list[date]:
    """Return the last day of each month from the month of ``start`` through that of ``end``."""
    indexes = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    months = [(index // 12, index % 12 + 1) for index in indexes]
    return [
        date(year, month, calendar.monthrange(year, month)[1]) for year, month in months
    ]


def date_literals(dates: Sequence[date]) -> str:
    """Format the distinct dates as a comma-separated list of SQL date literals."""
    return ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(set(dates)))


def explode_dates(dates: Sequence[date]) -> Column:
    """Explode into one row per distinct date."""
    return F.expr(f"explode(array({date_literals(dates)}))")


def explode_periods(day: Column, levels: Sequence[str]) -> Column:
    """Explode into one row per level, with the ``period_level`` and ``period_start`` for ``day``.

    The levels are ``day``, ``month``, ``quarter``, ``year`` and ``total``, which has a null start.
    """

    def build_period(level: str) -> Column:
        if level == "total":
            start = F.lit(None).cast("date")
        else:
            start = day if level == "day" else F.trunc(day, level)
        return F.struct(F.lit(level).alias("period_level"), start.alias("period_start"))

    return F.inline(F.array(*map(build_period, levels)))
