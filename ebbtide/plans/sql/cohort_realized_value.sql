WITH cohorts AS $customer_cohorts, grid AS (
    SELECT cohort_month, count(*) AS cohort_customers, unnest(range(19))::INTEGER AS month_offset
    FROM cohorts
    GROUP BY cohort_month
), payments AS (
    SELECT *, datediff('month', cohort_month, transaction_date) AS month_offset
    FROM $clean_transactions JOIN cohorts USING (msno)
)
SELECT *,
    sum(amount_paid) OVER (PARTITION BY cohort_month ORDER BY month_offset)::BIGINT
        AS cumulative_paid,
    cumulative_paid / cohort_customers AS value_per_customer
FROM (
    SELECT cohort_month, grid.month_offset, cohort_customers,
        count(DISTINCT msno) FILTER (actual_amount_paid > 0) AS paying_customers,
        coalesce(sum(actual_amount_paid), 0)::BIGINT AS amount_paid
    FROM grid LEFT JOIN payments USING (cohort_month, month_offset)
    WHERE grid.month_offset <= datediff('month', cohort_month, DATE '2017-03-01')
    GROUP BY ALL
)
