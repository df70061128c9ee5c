SELECT msno, monthly_value, transaction_date AS start_d,
    transaction_date + greatest(1, least(days_paid, days_to_next))::INTEGER AS end_d
FROM (
    SELECT *, membership_expire_date - transaction_date AS days_paid,
        lead(transaction_date) OVER (
            PARTITION BY msno
            ORDER BY transaction_date, membership_expire_date, monthly_value NULLS FIRST
        ) - transaction_date AS days_to_next
    FROM $subscription_value
    WHERE transaction_date IS NOT NULL
)
