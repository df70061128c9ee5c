"""Serve on-demand queries from persisted tables.

Invalid arguments raise ``ValueError``. Lookups with no match return an empty result.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ebbtide import defaults
from ebbtide.jobs.reporting import log
from ebbtide.operators import revenue, risk
from ebbtide.schemas import MART_SCHEMAS
from ebbtide.session import checkpoint
from ebbtide.warehouse import Warehouse


@dataclass(frozen=True)
class Page:
    """One page of results. ``count`` is the number of rows on this page, not the overall total."""

    rows: DataFrame
    count: int


def _read_scores(warehouse: Warehouse) -> DataFrame:
    return risk.assign_score_bands(warehouse.read("customer_risk_scores"))


def get_latest_metrics(
    warehouse: Warehouse, assumed_cac: float | None = None
) -> DataFrame:
    """Return the latest metrics snapshot, comparing LTV to CAC if ``assumed_cac`` is provided."""
    metrics_table = warehouse.table("business_metrics")
    if metrics_table.exists():
        history_df = metrics_table.read()
    else:
        history_df = warehouse.spark.createDataFrame([], MART_SCHEMAS["metrics"])
    return revenue.with_acquisition_cost(
        revenue.latest_metrics(history_df), assumed_cac
    )


def get_high_risk_page(
    warehouse: Warehouse,
    min_score: int = defaults.HIGH_RISK_SCORE,
    limit: int = risk.PAGE_SIZE,
    offset: int = 0,
) -> Page:
    """Return one page of customers scoring at least ``min_score``, highest risk first."""
    features_df = warehouse.read("customer_features")
    page_df = checkpoint(
        risk.high_risk_page(
            _read_scores(warehouse), features_df, min_score, limit, offset
        )
    )
    count = page_df.count()
    log.info(
        "page: min_score=%d, limit=%d, offset=%d, count=%d",
        min_score,
        limit,
        offset,
        count,
    )
    return Page(page_df, count)


def get_customer_profile(warehouse: Warehouse, msno: str | None = None) -> DataFrame:
    """Return the profile and risk score for one customer, or for all if ``msno`` is omitted."""
    return risk.get_customer_profiles(
        warehouse.read("customer_features"), _read_scores(warehouse), msno
    )
