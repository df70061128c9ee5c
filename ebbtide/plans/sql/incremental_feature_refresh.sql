WITH everything AS $all_billing_rows
SELECT *, msno IN (
    SELECT msno FROM $merge_feed_transactions WHERE is_new AND transaction_date <= DATE '2017-02-28'
) AS refreshed
FROM (WITH raw_transactions AS (FROM everything) FROM $customer_features)
