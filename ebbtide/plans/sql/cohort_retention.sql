WITH RECURSIVE steps(msno, cohort_month, step, end_d) AS (
    SELECT msno, cohort_month, start_d, end_d
    FROM $subscription_coverage JOIN $customer_cohorts USING (msno)
    UNION
    SELECT msno, cohort_month, (step + INTERVAL 1 MONTH)::DATE, end_d
    FROM steps
    WHERE step + INTERVAL 1 MONTH < end_d AND datediff('month', cohort_month, step) < 18
), cells AS (
    SELECT cohort_month, datediff('month', cohort_month, step)::INTEGER AS month_offset,
        count(DISTINCT msno) AS active_customers
    FROM steps
    GROUP BY ALL
)
SELECT cells.*, cohort_size,
    (2000 * active_customers + cohort_size) // (2 * cohort_size) / 10 AS retention_pct
FROM cells
JOIN (SELECT cohort_month, active_customers AS cohort_size FROM cells WHERE month_offset = 0)
    USING (cohort_month)
WHERE month_offset <= 18
