WITH days AS (
    SELECT day::DATE AS as_of_date
    FROM range(DATE '2015-01-01', DATE '2017-04-01', INTERVAL 1 DAY) days(day)
), in_force AS (
    SELECT *
    FROM $subscription_value
    JOIN days ON as_of_date >= transaction_date AND as_of_date < membership_expire_date
    QUALIFY 1 = row_number() OVER (
        PARTITION BY msno, as_of_date
        ORDER BY transaction_date DESC, membership_expire_date DESC, monthly_value DESC NULLS LAST
    )
)
SELECT as_of_date, active_customers, mrr,
    sign(units) * ((abs(units) + 50 * valued) // nullif(100 * valued, 0)) / 100 AS arpu
FROM (
    SELECT as_of_date, count(msno) AS active_customers, round(sum(monthly_value))::DOUBLE AS mrr,
        (sum(monthly_value) * 10000)::HUGEINT AS units, count(monthly_value) AS valued
    FROM days LEFT JOIN in_force USING (as_of_date)
    GROUP BY as_of_date
)
