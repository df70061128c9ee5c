SELECT msno, n_tx, tenure_days, recency_days, avg_plan_days, avg_paid, avg_discount,
    n_distinct_plans, n_payment_methods, auto_renew_share, n_cancels, ever_cancelled, total_paid,
    n_promo_tx, avg_monthly_value
FROM $customer_features
