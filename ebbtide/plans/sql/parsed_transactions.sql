-- Every staged billing row with its typed values and the first column at fault.
SELECT *,
    CASE WHEN payment_method_id IS NOT NULL AND t_method IS NULL THEN 'payment_method_id'
         WHEN payment_plan_days IS NOT NULL AND t_days IS NULL THEN 'payment_plan_days'
         WHEN plan_list_price IS NOT NULL AND t_price IS NULL THEN 'plan_list_price'
         WHEN actual_amount_paid IS NOT NULL AND t_paid IS NULL THEN 'actual_amount_paid'
         WHEN transaction_date IS NOT NULL AND t_date IS NULL THEN 'transaction_date'
         WHEN membership_expire_date IS NOT NULL AND t_expiry IS NULL THEN 'membership_expire_date'
    END AS bad_column
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(payment_method_id, ' *[+-]?[0-9]+ *')
             THEN try_cast(payment_method_id AS SMALLINT) END AS t_method,
        CASE WHEN regexp_full_match(payment_plan_days, ' *[+-]?[0-9]+ *')
             THEN try_cast(payment_plan_days AS SMALLINT) END AS t_days,
        CASE WHEN regexp_full_match(plan_list_price, ' *[+-]?[0-9]+ *')
             THEN try_cast(plan_list_price AS INTEGER) END AS t_price,
        CASE WHEN regexp_full_match(actual_amount_paid, ' *[+-]?[0-9]+ *')
             THEN try_cast(actual_amount_paid AS INTEGER) END AS t_paid,
        is_auto_renew = '1' AS t_auto_renew,
        is_cancel = '1' AS t_cancel,
        CASE WHEN regexp_full_match(transaction_date, '[0-9]{8}')
              AND transaction_date NOT LIKE '0000%'
             THEN try_strptime(transaction_date, '%Y%m%d')::DATE END AS t_date,
        CASE WHEN regexp_full_match(membership_expire_date, '[0-9]{8}')
              AND membership_expire_date NOT LIKE '0000%'
             THEN try_strptime(membership_expire_date, '%Y%m%d')::DATE END AS t_expiry
    FROM raw_transactions
)
