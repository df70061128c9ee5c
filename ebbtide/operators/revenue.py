"""Recurring revenue: point-in-time snapshots, the daily series and the monthly mart.

MRR is monthly recurring revenue, ARR is twelve times MRR, ARPU is MRR per customer, and LTV is
ARPU times the expected lifetime in months.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide import defaults
from ebbtide.functions.dates import explode_dates, explode_months, month_start
from ebbtide.functions.rounding import rounded_percent, rounded_ratio
from ebbtide.operators import subscriptions
from ebbtide.operators.frames import union_by_name

METRIC_COLUMNS = (
    "active_customers",
    "mrr",
    "arpu",
    "monthly_churn_rate",
    "avg_lifetime_months",
    "ltv",
    "arr",
)

# Unrounded and additive over customers, so corrections can be applied to them.
TOTAL_COLUMNS = ("active_customers", "known_values", "total_value")


def _mrr_and_arpu() -> dict[str, Column]:
    return {
        "mrr": F.round("total_value").cast("double"),
        "arpu": rounded_ratio(F.col("total_value"), F.col("known_values"), 2),
    }


def with_unit_economics(totals: DataFrame) -> DataFrame:
    """Add the ``METRIC_COLUMNS``, derived from ``TOTAL_COLUMNS`` and ``monthly_churn_rate``.

    LTV and ARR use the rounded ARPU and MRR so that the published figures reconcile.
    """
    lifetime = F.try_divide(F.lit(1.0), F.col("monthly_churn_rate"))
    return totals.withColumns(_mrr_and_arpu()).withColumns(
        {
            "avg_lifetime_months": lifetime,
            "ltv": F.col("arpu") * lifetime,
            "arr": F.col("mrr") * 12,
        }
    )


def churn_rate() -> Column:
    """Return the ``monthly_churn_rate`` aggregate: the fraction of labeled rows that churned."""
    return F.try_divide(F.count_if("is_churn"), F.count("is_churn")).alias(
        "monthly_churn_rate"
    )


def aggregate_customer_totals(customer_values: DataFrame, *keys: str) -> DataFrame:
    """Aggregate per-customer ``monthly_value`` rows into ``TOTAL_COLUMNS``, grouped by ``keys``."""
    return customer_values.groupBy(*keys).agg(
        F.count("*").alias("active_customers"),
        F.count("monthly_value").alias("known_values"),
        F.sum("monthly_value").alias("total_value"),
    )


def business_metrics(
    events: DataFrame,
    customers: DataFrame,
    as_of_dates: Sequence[date] = (defaults.CUTOFF,),
) -> DataFrame:
    """Compute one snapshot per date in a single pass, including dates with no active customers.

    The churn rate is computed over all labeled customers and is the same for every date.
    """
    revenue = aggregate_customer_totals(
        subscriptions.get_active_on_dates(events, as_of_dates), "as_of_date"
    )
    return (
        customers.agg(churn_rate())
        .withColumn("as_of_date", explode_dates(as_of_dates))
        .unionByName(revenue, allowMissingColumns=True)
        .groupBy("as_of_date")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("monthly_churn_rate", *TOTAL_COLUMNS)
            ]
        )
        .fillna(0, ["active_customers"])
        .transform(with_unit_economics)
        .select("as_of_date", *METRIC_COLUMNS)
    )


def latest_metrics(history: DataFrame) -> DataFrame:
    """Return the latest snapshot by ``as_of_date``, not by run time. Empty if ``history`` is."""
    return (
        history.select("as_of_date", *METRIC_COLUMNS)
        .orderBy(F.desc("as_of_date"))
        .limit(1)
    )


def with_acquisition_cost(
    metrics: DataFrame,
    assumed_cac: float | None = None,
    currency: str = defaults.CURRENCY,
) -> DataFrame:
    """Add the currency, an assumed customer acquisition cost (CAC) and the LTV-to-CAC ratio.

    CAC cannot be derived from billing data, so it and the ratio are null without ``assumed_cac``.
    """
    if assumed_cac is not None and not assumed_cac > 0:
        raise ValueError(
            f"the assumed acquisition cost must be above 0, not {assumed_cac}"
        )
    cac = F.lit(assumed_cac).cast("double")
    return metrics.withColumns(
        {
            "currency": F.lit(currency),
            "assumed_cac": cac,
            "ltv_to_cac": F.bround(F.col("ltv") / cac, 2),
        }
    )


def _sum_totals(parts: DataFrame, key: Column | str) -> DataFrame:
    return parts.groupBy(key).agg(*[F.sum(name).alias(name) for name in TOTAL_COLUMNS])


def compute_daily_mrr(
    events: DataFrame,
    first_day: date = defaults.HISTORY_START,
    last_day: date = defaults.HISTORY_END,
) -> DataFrame:
    """Compute daily point-in-time active customers, MRR and ARPU, counting each customer once.

    Plans active on the same days of a month are pre-aggregated before exploding to days, so the
    cost scales with the number of events rather than with customers times days.
    """
    daily_totals = (
        aggregate_customer_totals(
            subscriptions.build_active_day_bitmasks(events, first_day, last_day),
            "month",
            "days",
        )
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(30))))
        .filter(F.getbit("days", "bit") == 1)
        .select(F.date_add("month", "bit").alias("as_of_date"), *TOTAL_COLUMNS)
        .filter(F.col("as_of_date").between(first_day, last_day))
    )
    date_spine = events.sparkSession.range(
        (last_day - first_day).days + 1, numPartitions=1
    ).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("as_of_date"),
        F.lit(0).alias("active_customers"),
    )
    return (
        _sum_totals(union_by_name([daily_totals, date_spine]), "as_of_date")
        .withColumns(_mrr_and_arpu())
        .select("as_of_date", "active_customers", "mrr", "arpu")
    )


def compute_monthly_totals(
    billing_days: DataFrame,
    first_month: date = defaults.HISTORY_START,
    last_month: date = defaults.HISTORY_END,
) -> DataFrame:
    """Compute ``TOTAL_COLUMNS`` for each month that overlaps a coverage interval.

    Every overlapping interval contributes its full value, so a mid-month renewal counts twice.
    The result is therefore well above the point-in-time MRR from ``compute_daily_mrr``. Each
    customer is counted once, on their last interval in the month.
    """
    return compute_timeline_totals(
        subscriptions.with_coverage_ends(billing_days), first_month, last_month
    )


def compute_timeline_totals(
    timeline: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute monthly totals from the output of ``with_coverage_ends``, in any row order."""
    start_month_index, end_month_index = subscriptions.month_index_bounds()
    # Pre-aggregate intervals that span the same months before exploding to one row per month.
    span_totals = (
        timeline.withColumnRenamed("transaction_date", "start_d")
        .groupBy(
            start_month_index.alias("first"),
            end_month_index.alias("last"),
            "followed_in_month",
        )
        .agg(
            F.count("*").alias("intervals"),
            F.count("day_value").alias("first_known"),
            F.sum("day_value").alias("first_value"),
            F.count("monthly_value").alias("later_known"),
            F.sum("monthly_value").alias("later_value"),
        )
    )
    months = explode_months(
        F.col("first"), F.col("last"), within=(first_month, last_month)
    )
    partial_totals = span_totals.select("*", months).selectExpr(
        "month_index",
        "if(month_index = last AND followed_in_month, 0, intervals) AS active_customers",
        "if(month_index = first, first_known, later_known) AS known_values",
        "if(month_index = first, first_value, later_value) AS total_value",
    )
    return _sum_totals(partial_totals, month_start("month_index").alias("month"))


def merge_totals(parts: DataFrame) -> DataFrame:
    """Sum the unioned monthly totals of disjoint sets of customers."""
    return _sum_totals(parts, "month")


def restate_totals(
    totals: DataFrame, outdated: DataFrame, current: DataFrame
) -> DataFrame:
    """Replace some customers' ``outdated`` contribution to the monthly totals with ``current``."""
    retractions = outdated.withColumns({name: -F.col(name) for name in TOTAL_COLUMNS})
    return (
        _sum_totals(
            union_by_name(
                [totals.select("month", *TOTAL_COLUMNS), retractions, current]
            ),
            "month",
        ).filter("active_customers > 0")
        # Retracting every value leaves 0, but a sum over no values should be null.
        .withColumn("total_value", F.expr("if(known_values > 0, total_value, NULL)"))
    )


def with_monthly_metrics(totals: DataFrame) -> DataFrame:
    """Add rounded MRR, ARPU and MRR growth since the previous row to the monthly totals."""
    mrr = F.round("total_value")
    previous_mrr = F.lag(mrr).over(Window.orderBy("month"))
    return totals.withColumns(
        {
            "mrr": mrr.cast("double"),
            "arpu": rounded_ratio(F.col("total_value"), F.col("active_customers"), 2),
            "mrr_mom_change": (mrr - previous_mrr).cast("double"),
            "mrr_mom_pct": rounded_percent(mrr - previous_mrr, previous_mrr),
        }
    )


def select_published_months(mart: DataFrame) -> DataFrame:
    """Return the analyst-facing monthly mart, dropping the totals used only for corrections."""
    return mart.drop("known_values", "total_value")


def mrr_monthly(
    events: DataFrame,
    first_month: date = defaults.HISTORY_START,
    last_month: date = defaults.HISTORY_END,
) -> DataFrame:
    """Compute monthly customers, MRR, ARPU and growth, counted as in ``compute_monthly_totals``."""
    totals = compute_monthly_totals(
        subscriptions.aggregate_billing_days(events), first_month, last_month
    )
    return select_published_months(with_monthly_metrics(totals))


def compare_mrr_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of the monthly mart and flag the restated months."""

    def select_with_suffix(mart: DataFrame, suffix: str) -> DataFrame:
        return mart.selectExpr(
            "month", f"active_customers customers_{suffix}", f"mrr mrr_{suffix}"
        )

    return (
        select_with_suffix(before, "before")
        .join(select_with_suffix(after, "after"), "month", "full")
        .selectExpr(
            "month",
            "customers_before",
            "customers_after",
            "mrr_before",
            "mrr_after",
            "coalesce(mrr_after, 0) - coalesce(mrr_before, 0) AS mrr_change",
            "NOT (customers_before <=> customers_after AND mrr_before <=> mrr_after) AS restated",
        )
    )
