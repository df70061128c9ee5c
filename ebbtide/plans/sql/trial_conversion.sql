WITH bought AS $payments, trials AS (
    SELECT msno, min(transaction_date) AS started
    FROM bought
    WHERE actual_amount_paid = 0 AND payment_plan_days > 0
    GROUP BY msno
), outcomes AS (
    SELECT started, min(paid.transaction_date - started) AS waited
    FROM trials LEFT JOIN (FROM bought WHERE actual_amount_paid > 0) paid USING (msno)
    GROUP BY msno, started
)
SELECT date_trunc('month', started)::DATE AS trial_month, count(*) AS trials,
    count(waited) AS converted, converted / count(*) AS conversion_rate,
    avg(waited) AS avg_days_to_convert
FROM outcomes
WHERE coalesce(waited > 0, true)
GROUP BY trial_month
