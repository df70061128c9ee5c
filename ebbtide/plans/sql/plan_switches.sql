WITH days AS (
    SELECT *, dense_rank() OVER (PARTITION BY msno ORDER BY transaction_date) AS day_no
    FROM $purchases
    QUALIFY 1 = row_number() OVER (
        PARTITION BY msno, transaction_date
        ORDER BY membership_expire_date DESC, monthly_value DESC NULLS LAST, payment_plan_days DESC
    )
)
SELECT earlier.payment_plan_days AS from_plan_days, later.payment_plan_days AS to_plan_days,
    count(*) AS purchases, avg(later.monthly_value - earlier.monthly_value) AS avg_value_change,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.payment_plan_days) AS share
FROM days earlier JOIN days later ON later.msno = earlier.msno AND later.day_no = earlier.day_no + 1
GROUP BY earlier.payment_plan_days, later.payment_plan_days
