"""Month-over-month MRR movements and customer state transitions."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide import defaults
from ebbtide.functions.dates import month_ends, month_index, month_start
from ebbtide.operators.frames import create_values_df, union_by_name, sum_or_zero
from ebbtide.operators.subscriptions import get_active_at_month_ends

# Month-end customer states, in order: active for the first time, retained, reactivated, inactive
# for the first month, and inactive for longer.
STATES = ("new", "kept", "returned", "lapsed", "dormant")


def build_month_end_states(
    value_df: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return each customer's active month ends with state, previous value and next active month.

    ``value`` and ``previous_value`` treat a null amount as 0. ``next_active`` is the
    ``month_index`` of the customer's next active month end, if there is one.
    """
    customer_window = Window.partitionBy("msno").orderBy("month_index")
    months_since_active = F.col("month_index") - F.lag("month_index").over(
        customer_window
    )
    state = (
        F.when(months_since_active == 1, "kept")
        .when(months_since_active > 1, "returned")
        .otherwise("new")
    )
    return (
        get_active_at_month_ends(value_df, first_month, last_month)
        .selectExpr("msno", "month_index", "coalesce(monthly_value, 0) AS value")
        .withColumns(
            {
                "state": state,
                "previous_value": F.lag("value").over(customer_window),
                "next_active": F.lead("month_index").over(customer_window),
            }
        )
    )


def compute_mrr_movements(
    value_df: DataFrame,
    first_month: date = defaults.HISTORY_START,
    last_month: date = defaults.HISTORY_END,
) -> DataFrame:
    """Compute the exact bridge from each month's opening MRR to its closing MRR.

    Opening + new + reactivation + expansion - contraction - churned = closing.
    """
    calendar = create_values_df(
        value_df.sparkSession, "day", month_ends(first_month, last_month)
    )
    month_spine = calendar.select(month_index("day").alias("month_index"))
    is_new, is_reactivated, is_retained = (
        F.col("state") == state for state in ("new", "returned", "kept")
    )
    churns_next_month = F.expr(
        "state IS NOT NULL AND NOT next_active <=> month_index + 1"
    )
    mrr_change = F.col("value") - F.col("previous_value")
    monthly_totals = (
        union_by_name(
            [build_month_end_states(value_df, first_month, last_month), month_spine]
        )
        .groupBy("month_index")
        .agg(
            F.sum("value").alias("closing"),
            F.sum(F.when(is_new, F.col("value"))).alias("new"),
            F.sum(F.when(is_reactivated, F.col("value"))).alias("reactivation"),
            F.sum(F.when(is_retained & (mrr_change > 0), mrr_change)).alias(
                "expansion"
            ),
            F.sum(F.when(is_retained & (mrr_change < 0), -mrr_change)).alias(
                "contraction"
            ),
            F.sum(F.when(churns_next_month, F.col("value"))).alias("leaving"),
            F.count_if(is_new).alias("new_customers"),
            F.count_if(is_reactivated).alias("reactivated_customers"),
            F.count_if(churns_next_month).alias("leaving_customers"),
        )
    )
    month_window = Window.orderBy("month_index")
    amounts = {
        "opening": F.lag("closing").over(month_window),
        **{
            name: F.col(name)
            for name in ("new", "reactivation", "expansion", "contraction")
        },
        "churned": F.lag("leaving").over(month_window),
        "closing": F.col("closing"),
    }
    return monthly_totals.select(
        F.last_day(month_start("month_index")).alias("month_end"),
        *[
            F.coalesce(amount, F.lit(0)).cast("decimal(28,4)").alias(f"{name}_mrr")
            for name, amount in amounts.items()
        ],
        "new_customers",
        "reactivated_customers",
        F.lag("leaving_customers", default=0)
        .over(month_window)
        .alias("churned_customers"),
    )


def compute_revenue_retention(movements: DataFrame) -> DataFrame:
    """Compute monthly gross and net revenue retention, relative to opening MRR, and quick ratio.

    Gross retention counts only contraction and churn; net retention offsets them with expansion.
    The quick ratio is total MRR gained divided by total MRR lost.
    """
    lost = "double(contraction_mrr + churned_mrr)"
    gained = "double(new_mrr + reactivation_mrr + expansion_mrr)"
    opening = "double(opening_mrr)"
    return movements.selectExpr(
        "month_end",
        "opening_mrr",
        f"1 - try_divide({lost}, {opening}) AS gross_retention",
        f"1 - try_divide({lost} - double(expansion_mrr), {opening}) AS net_retention",
        f"try_divide({gained}, {lost}) AS quick_ratio",
    )


def count_state_transitions(
    value_df: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count customer-months and sum their value for each ``state`` and ``next_state`` pair.

    The last month has no transition yet: rows with a null ``next_state`` are the current base.
    Inactive months are counted from gap lengths instead of being exploded into rows.
    """
    end_index_exclusive = month_index(last_month) + 1
    gap_months = (
        F.coalesce("next_active", end_index_exclusive) - F.col("month_index") - 1
    )
    has_next_active = F.col("next_active").isNotNull()
    gaps = build_month_end_states(value_df, first_month, last_month).select(
        "state",
        "value",
        gap_months.alias("gap"),
        F.when(has_next_active, "kept").alias("stay"),
        F.when(has_next_active, "returned").alias("comeback"),
    )
    # Transitions from the active month, then from the first, middle and last months of its gap.
    transitions_expr = """
        stack(4,
            state, if(gap = 0, stay, 'lapsed'), 1, value,
            'lapsed', if(gap = 1, comeback, 'dormant'), int(gap >= 1), NULL,
            'dormant', 'dormant', gap - 2, NULL,
            'dormant', comeback, int(gap >= 2), NULL
        ) AS (state, next_state, months, value)
    """
    return (
        gaps.selectExpr(transitions_expr)
        .filter("months > 0")
        .groupBy("state", "next_state")
        .agg(F.sum("months").alias("months"), sum_or_zero("value").alias("total_value"))
    )


def _summarize_states(transitions: DataFrame) -> DataFrame:
    """Compute each state's current ``customers``, ``mean_value`` and transition probabilities."""
    next_state = F.col("next_state")

    def sum_months(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("months"))).cast("double")

    def probability(target: str) -> Column:
        observed = F.try_divide(
            sum_months(next_state == target), sum_months(next_state.isNotNull())
        )
        return F.coalesce(observed, (F.col("state") == target).cast("double"))

    mean_value = F.try_divide(F.sum("total_value").cast("double"), F.sum("months"))
    return (
        union_by_name(
            [transitions, create_values_df(transitions.sparkSession, "state", STATES)]
        )
        .groupBy("state")
        .agg(
            sum_months(next_state.isNull()).alias("customers"),
            F.coalesce(mean_value, F.lit(0.0)).alias("mean_value"),
            F.map_from_arrays(
                F.lit(list(STATES)), F.array(*map(probability, STATES))
            ).alias("shares"),
        )
    )


def _advance_one_month(states: Column) -> Column:
    """Apply one month of transition probabilities to an array of state summaries."""

    def update_customers(target: Column) -> Column:
        inflows = F.transform(
            states, lambda source: source.customers * source.shares[target.state]
        )
        return target.withField(
            "customers", F.aggregate(inflows, F.lit(0.0), lambda a, b: a + b)
        )

    return F.transform(states, update_customers)


def project_subscriber_base(
    transitions: DataFrame, horizon_months: int = 24
) -> DataFrame:
    """Project the subscriber base as a Markov chain using the observed transition probabilities.

    No new customers are added. A state with no observed outgoing transitions keeps its customers.
    """
    monthly_states = F.aggregate(
        F.array_repeat(F.lit(0), horizon_months),
        F.array("now"),
        lambda acc, _: F.array_append(acc, _advance_one_month(F.element_at(acc, -1))),
    )
    return (
        _summarize_states(transitions)
        .agg(
            F.collect_list(
                F.struct("state", "customers", "mean_value", "shares")
            ).alias("now")
        )
        .select(F.posexplode(monthly_states).alias("months_ahead", "states"))
        .select("months_ahead", F.inline("states"))
        .selectExpr(
            "months_ahead",
            "state AS state_name",
            "customers AS expected_customers",
            "customers * mean_value AS expected_mrr",
        )
    )
