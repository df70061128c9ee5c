WITH days AS (
    SELECT signal_name, transaction_date, count(*) AS n_tx, count(*) FILTER (marked) AS n_marked
    FROM (
        SELECT transaction_date,
            unnest(['zero_day', 'bad_expiry', 'free', 'cancel']) AS signal_name,
            unnest([NOT plan_days_valid, NOT expire_date_valid, actual_amount_paid = 0, is_cancel])
                AS marked
        FROM $clean_transactions
        WHERE transaction_date IS NOT NULL
    )
    GROUP BY ALL
), judged AS (
    SELECT *, sum(n_marked) OVER signal / sum(n_tx) OVER signal AS usual_share,
        n_marked >= 10 AND n_marked * sum(n_tx) OVER signal > 3 * n_tx * sum(n_marked) OVER signal
            AS is_abnormal
    FROM days
    WINDOW signal AS (PARTITION BY signal_name)
), abnormal AS (
    SELECT signal_name AS name, transaction_date AS day FROM judged WHERE is_abnormal
)
SELECT *,
    (
        SELECT max(day) FROM abnormal
        WHERE is_abnormal AND name = signal_name AND day <= transaction_date
            AND day - 1 NOT IN (SELECT day FROM abnormal WHERE name = signal_name)
    ) AS incident_start,
    (
        SELECT min(day) FROM abnormal
        WHERE is_abnormal AND name = signal_name AND day >= transaction_date
            AND day + 1 NOT IN (SELECT day FROM abnormal WHERE name = signal_name)
    ) AS incident_end
FROM judged
