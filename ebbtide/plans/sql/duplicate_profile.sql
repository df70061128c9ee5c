SELECT comparison, sum(n)::BIGINT AS row_count, count(*) FILTER (n > 1) AS duplicate_groups,
    sum(n - 1)::BIGINT AS surplus_rows, count(*) FILTER (files > 1) AS cross_file_groups,
    max(n) AS largest_group
FROM (
    SELECT 'text' AS comparison, count(*) AS n, count(DISTINCT _source_file) AS files
    FROM raw_transactions
    GROUP BY msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid,
        is_auto_renew, transaction_date, membership_expire_date, is_cancel
    UNION ALL
    SELECT 'typed', count(*), count(DISTINCT _source_file)
    FROM $parsed_transactions
    WHERE bad_column IS NULL
    GROUP BY msno, t_method, t_days, t_price, t_paid, t_auto_renew, t_cancel, t_date, t_expiry
)
GROUP BY comparison
