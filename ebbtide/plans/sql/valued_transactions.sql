-- DuckDB divides decimals as doubles, so exact rounding is done in whole ten-thousandths.
SELECT *,
    (sign(actual_amount_paid)
        * ((abs(actual_amount_paid::BIGINT) * 600000 + payment_plan_days)
            // (2 * payment_plan_days::BIGINT))
        * 0.0001)::DECIMAL(18, 4) AS monthly_value
FROM $clean_transactions
WHERE membership_expire_date IS NOT NULL AND payment_plan_days > 0
