WITH everything AS $all_billing_rows
SELECT month, published.active_customers AS customers_before,
    rebuilt.active_customers AS customers_after,
    published.mrr AS mrr_before, rebuilt.mrr AS mrr_after,
    coalesce(mrr_after, 0) - coalesce(mrr_before, 0) AS mrr_change,
    customers_before IS DISTINCT FROM customers_after OR mrr_before IS DISTINCT FROM mrr_after
        AS restated
FROM $mrr_monthly published
FULL JOIN (WITH raw_transactions AS (FROM everything) FROM $mrr_monthly) rebuilt USING (month)
