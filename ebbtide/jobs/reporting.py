"""Logging and run timestamp helpers shared by jobs."""

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger("ebbtide")


def log_summary(title: str, summary_df: DataFrame) -> None:
    """Log a summary DataFrame, one line per row."""
    for row in summary_df.toLocalIterator():
        log.info(
            "%s: %s", title, ", ".join(f"{k}={v}" for k, v in row.asDict().items())
        )


def timestamp_literal(timestamp: datetime | None = None) -> Column:
    """Return a second-precision timestamp literal for all rows of a run (default: now, in UTC)."""
    timestamp = (timestamp or datetime.now(UTC)).replace(microsecond=0, tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ'{timestamp.isoformat()}'")
