SELECT due.msno, due.cutoff + 1 AS expiry_month, due.membership_expire_date AS expire_date,
    due.is_auto_renew, min(renewal.transaction_date) AS renewal_date,
    count(renewal.transaction_date) = 0 AS is_churn
FROM $last_transaction_by_cutoff due
LEFT JOIN $purchases renewal
    ON renewal.msno = due.msno
    AND renewal.membership_expire_date > due.membership_expire_date
    AND renewal.transaction_date > due.cutoff
    AND renewal.transaction_date <= due.membership_expire_date + 30
WHERE due.cutoff < DATE '2017-02-01'
    AND date_trunc('month', due.membership_expire_date) = due.cutoff + 1
GROUP BY ALL
