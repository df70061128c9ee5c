-- The business metrics at every month end.
SELECT cutoff AS as_of_date, active_customers, mrr,
    sign(units) * ((abs(units) + 50 * valued) // nullif(100 * valued, 0)) / 100 AS arpu,
    rate AS monthly_churn_rate, 1 / nullif(rate, 0) AS avg_lifetime_months,
    arpu * avg_lifetime_months AS ltv, mrr * 12 AS arr
FROM (
    SELECT cutoff, count(msno) AS active_customers, round(sum(monthly_value))::DOUBLE AS mrr,
        (sum(monthly_value) * 10000)::HUGEINT AS units, count(monthly_value) AS valued,
        (SELECT avg(is_churn::INTEGER) FROM $clean_customers) AS rate
    FROM $month_ends LEFT JOIN $active_by_cutoff USING (cutoff)
    GROUP BY cutoff
)
