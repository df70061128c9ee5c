-- The day and month of each customer's first dated transaction.
SELECT msno, min(transaction_date) AS first_date,
    make_date(year(first_date), month(first_date), 1) AS cohort_month
FROM $clean_transactions
WHERE transaction_date IS NOT NULL
GROUP BY msno
