SELECT msno, t_method AS payment_method_id, t_days AS payment_plan_days,
    t_price AS plan_list_price, t_paid AS actual_amount_paid, t_auto_renew AS is_auto_renew,
    t_cancel AS is_cancel, t_date AS transaction_date,
    if(year(t_expiry) BETWEEN 2015 AND 2018, t_expiry, NULL) AS membership_expire_date,
    year(t_expiry) BETWEEN 2015 AND 2018 AS expire_date_valid,
    t_days > 0 AS plan_days_valid
FROM $parsed_transactions
WHERE bad_column IS NULL
GROUP BY msno, t_method, t_days, t_price, t_paid, t_auto_renew, t_cancel, t_date, t_expiry
