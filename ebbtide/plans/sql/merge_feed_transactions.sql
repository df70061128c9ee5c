WITH everything AS $all_billing_rows, stored AS $clean_transactions
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT *, true
FROM (
    FROM (WITH raw_transactions AS (FROM everything) FROM $clean_transactions)
    EXCEPT ALL
    FROM stored
)
