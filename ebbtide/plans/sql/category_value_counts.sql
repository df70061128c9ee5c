SELECT field_name, value_a, value_b, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY field_name) AS row_share
FROM (
    SELECT column_name AS field_name, cell AS value_a, NULL::VARCHAR AS value_b
    FROM $staged_cells
    WHERE column_name IN ('gender', 'city', 'registered_via', 'payment_method_id')
    UNION ALL
    SELECT 'auto_renew_cancel', is_auto_renew, is_cancel FROM raw_transactions
)
GROUP BY field_name, value_a, value_b
