WITH service_days AS (
    SELECT transaction_date, payment_plan_days, paid,
        transaction_date + unnest(range(payment_plan_days))::INTEGER AS day
    FROM (
        SELECT transaction_date, if(plan_days_valid, payment_plan_days, 1) AS payment_plan_days,
            sum(actual_amount_paid) AS paid
        FROM $payments
        GROUP BY ALL
    )
    WHERE paid IS NOT NULL
)
SELECT date_trunc('month', cutoff)::DATE AS month,
    sum(if(day = transaction_date AND last_day(day) = cutoff, paid, 0))::BIGINT AS billed,
    fsum(if(last_day(day) = cutoff, paid / payment_plan_days, 0)) AS recognized,
    fsum(if(day > cutoff, paid / payment_plan_days, 0)) AS deferred
FROM service_days JOIN $month_ends ON cutoff BETWEEN transaction_date AND last_day(day)
GROUP BY cutoff
