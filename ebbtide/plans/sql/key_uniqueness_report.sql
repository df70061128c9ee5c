SELECT table_name, source_file, sum(n)::BIGINT AS row_count, count(*) AS distinct_keys,
    count(*) FILTER (n > 1) AS repeated_keys, sum(n - 1)::BIGINT AS surplus_rows,
    max(n) AS max_rows_per_key, max(n) = 1 AS is_unique
FROM (
    SELECT table_name, _source_file AS source_file, count(*) AS n
    FROM (
        SELECT 'raw_members' AS table_name, _source_file, msno FROM raw_members
        UNION ALL SELECT 'raw_transactions', _source_file, msno FROM raw_transactions
        UNION ALL SELECT 'raw_train', _source_file, msno FROM raw_train
    )
    GROUP BY GROUPING SETS ((table_name, _source_file, msno), (table_name, msno))
)
GROUP BY table_name, source_file
