SELECT raw_rows, rejected_rows, raw_rows - rejected_rows - clean_rows AS duplicate_rows,
    clean_rows, bad_expiry_rows, zero_day_rows, customers, labeled,
    (20000 * churned + labeled) // nullif(2 * labeled, 0) / 100 AS churn_pct
FROM (SELECT count(*) AS raw_rows, count(bad_column) AS rejected_rows FROM $parsed_transactions)
POSITIONAL JOIN (
    SELECT count(*) AS clean_rows,
        count(*) FILTER (NOT expire_date_valid) AS bad_expiry_rows,
        count(*) FILTER (NOT plan_days_valid) AS zero_day_rows
    FROM $clean_transactions
)
POSITIONAL JOIN (
    SELECT count(*) AS customers, count(is_churn) AS labeled, count(*) FILTER (is_churn) AS churned
    FROM $clean_customers
)
