SELECT payment_plan_days, count(*) AS n_tx, count(DISTINCT msno) AS customers,
    avg(plan_list_price) AS avg_list_price, avg(actual_amount_paid) AS avg_paid,
    if(payment_plan_days > 0, avg_paid * 30 / payment_plan_days, NULL) AS avg_monthly_value
FROM $clean_transactions
GROUP BY payment_plan_days
