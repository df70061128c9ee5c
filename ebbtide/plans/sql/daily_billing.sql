SELECT transaction_date, count(*) AS n_tx, count(DISTINCT msno) AS customers,
    coalesce(sum(actual_amount_paid), 0)::BIGINT AS amount_paid,
    count(*) FILTER (is_cancel) AS n_cancels, count(*) FILTER (is_auto_renew) AS n_auto_renew,
    count(*) FILTER (actual_amount_paid = 0) AS n_promo_tx
FROM $clean_transactions
WHERE transaction_date IS NOT NULL
GROUP BY transaction_date
