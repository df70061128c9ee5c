WITH totals AS (
    SELECT date_trunc('month', cutoff)::DATE AS month, count(DISTINCT msno) AS active_customers,
        (sum(monthly_value) * 10000)::HUGEINT AS units, round(sum(monthly_value))::HUGEINT AS whole
    FROM $subscription_coverage
    JOIN $month_ends ON cutoff BETWEEN start_d AND last_day(end_d - 1)
    GROUP BY cutoff
)
SELECT month, active_customers, whole::DOUBLE AS mrr,
    sign(units) * ((abs(units) + 50 * active_customers) // (100 * active_customers)) / 100 AS arpu,
    (whole - earlier)::DOUBLE AS mrr_mom_change,
    sign(whole - earlier) * sign(earlier)
        * ((20000 * abs(whole - earlier) + abs(earlier)) // nullif(2 * abs(earlier), 0)) / 100
        AS mrr_mom_pct
FROM (SELECT *, lag(whole) OVER (ORDER BY month) AS earlier FROM totals)
