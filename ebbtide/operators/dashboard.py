"""The dashboard's measures, calendars and chart series, computed from the reporting marts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide import defaults
from ebbtide.functions.dates import explode_periods
from ebbtide.operators.frames import combine_aggregates, union_by_name
from ebbtide.operators.revenue import METRIC_COLUMNS, latest_metrics

# The join key between each dated mart and its calendar.
MART_DATE_COLUMNS = {
    "metrics": "as_of_date",
    "mrr_monthly": "month",
    "cohort_retention": "cohort_month",
}


def compute_headline_measures(metrics: DataFrame) -> DataFrame:
    """Return the latest snapshot with the retention rate and expected customers lost per month."""
    return latest_metrics(metrics).selectExpr(
        *METRIC_COLUMNS,
        "1 - monthly_churn_rate AS retention_rate",
        "bigint(round(active_customers * monthly_churn_rate)) AS customers_lost",
    )


def compute_high_risk_measures(
    distribution: DataFrame, min_band_start: int = defaults.HIGH_RISK_SCORE
) -> DataFrame:
    """Compute the size, share and unweighted mean churn probability of the high-risk bands.

    Only whole bands are included, so by default high risk starts at score 81 here.
    """
    high_risk_filter = f"FILTER (WHERE score_lo >= {min_band_start:d})"
    return distribution.selectExpr(
        "sum(customers) AS scored_customers",
        f"sum(customers) {high_risk_filter} AS high_risk_count",
        f"try_divide(sum(customers) {high_risk_filter}, sum(customers)) AS high_risk_share",
        f"avg(avg_churn_prob) {high_risk_filter} AS high_risk_avg_prob",
    )


def compute_revenue_risk_measures(revenue_at_risk: DataFrame) -> DataFrame:
    """Split the MRR of scored active customers into at-risk and retained revenue."""
    totals = revenue_at_risk.selectExpr(
        "sum(expected_monthly_revenue_at_risk) AS monthly_at_risk",
        "sum(mrr_in_band) AS mrr_covered",
    )
    return totals.selectExpr(
        "*",
        "mrr_covered - monthly_at_risk AS monthly_retained",
        "try_divide(monthly_at_risk, mrr_covered) AS at_risk_share",
        "try_divide(mrr_covered - monthly_at_risk, mrr_covered) AS retained_share",
        "12 * monthly_at_risk AS annual_at_risk",
    )


def compute_measures(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Combine all twenty measures into one row. Measures from an empty mart are null."""
    return combine_aggregates(
        compute_headline_measures(marts["metrics"]),
        marts["mrr_monthly"].agg(F.max("mrr").alias("peak_mrr")),
        compute_high_risk_measures(marts["risk_distribution"]),
        compute_revenue_risk_measures(marts["revenue_at_risk"]),
    )


def build_mart_series(mart: DataFrame, category: str, **charts: Column) -> DataFrame:
    """Aggregate the mart by ``category``, cast to string, into one row per chart and category."""
    return (
        mart.groupBy(F.col(category).cast("string").alias("category"))
        .agg(
            *[
                aggregate.cast("double").alias(name)
                for name, aggregate in charts.items()
            ]
        )
        .unpivot("category", list(charts), "chart", "chart_value")
        .select("chart", "category", "chart_value")
    )


def build_chart_series(
    marts: Mapping[str, DataFrame], segment_type: str = "auto_renew"
) -> DataFrame:
    """Build the five standard chart series, filtering the segment chart to ``segment_type``."""
    segments = marts["churn_by_segment"].filter(F.col("segment_type") == segment_type)
    trends = {"mrr_trend": F.sum("mrr"), "customer_trend": F.sum("active_customers")}
    total_customers = F.sum("customers")
    total_at_risk = F.sum("expected_monthly_revenue_at_risk")
    return union_by_name(
        [
            build_mart_series(marts["mrr_monthly"], "month", **trends),
            build_mart_series(segments, "segment", segment_churn=F.avg("churn_pct")),
            build_mart_series(
                marts["risk_distribution"],
                "score_lo",
                customers_by_band=total_customers,
            ),
            build_mart_series(
                marts["revenue_at_risk"], "score_lo", risk_by_band=total_at_risk
            ),
        ]
    )


def build_reporting_calendar(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Build a date dimension for each dated mart, covering the full years that its dates span."""
    years = union_by_name(
        marts[name].select(
            F.lit(name).alias("mart_name"), F.year(column).alias("year_no")
        )
        for name, column in MART_DATE_COLUMNS.items()
    )
    return (
        years.groupBy("mart_name")
        .agg(F.sequence(F.min("year_no"), F.max("year_no")).alias("years"))
        .selectExpr("mart_name", "explode(years) AS year_no")
        .selectExpr(
            "*",
            "explode(sequence(1, dayofyear(make_date(year_no, 12, 31)))) AS nth_day",
        )
        .selectExpr(
            "*", "date_add(make_date(year_no, 1, 1), nth_day - 1) AS calendar_date"
        )
        .selectExpr(
            "mart_name",
            "calendar_date",
            "year_no",
            "month(calendar_date) AS month_no",
            "date_format(make_date(2000, month(calendar_date), 15), 'MMMM') AS month_name",
            "quarter(calendar_date) AS quarter_no",
            "concat('Qtr ', quarter(calendar_date)) AS quarter_name",
            "day(calendar_date) AS day_no",
        )
    )


def build_calendar_rollup(monthly_mrr: DataFrame) -> DataFrame:
    """Roll up the monthly revenue mart by day, month, quarter and year, with a grand total.

    MRR is not additive over time, so each period also includes the MRR of its last month.
    """
    levels = ("day", "month", "quarter", "year", "total")
    return (
        monthly_mrr.select("*", explode_periods(F.col("month"), levels))
        .groupBy("period_level", "period_start")
        .agg(
            F.count("*").alias("mart_rows"),
            F.sum("mrr").alias("mrr_sum"),
            F.sum("active_customers").alias("active_customers_sum"),
            F.max_by("mrr", "month").alias("closing_mrr"),
        )
    )
