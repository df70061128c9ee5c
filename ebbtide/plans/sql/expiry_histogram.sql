SELECT date_trunc('month', membership_expire_date)::DATE AS expiry_month, count(*) AS n_tx,
    count(DISTINCT msno) AS customers
FROM $clean_transactions
WHERE membership_expire_date IS NOT NULL AND msno IN (SELECT msno FROM $current_labels)
GROUP BY expiry_month
