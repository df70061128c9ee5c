SELECT period_level, period_start::DATE AS period_start, count(*) AS mart_rows,
    sum(mrr) AS mrr_sum, sum(active_customers)::BIGINT AS active_customers_sum,
    last(mrr ORDER BY month) AS closing_mrr
FROM (
    SELECT *, unnest(['day', 'month', 'quarter', 'year', 'total']) AS period_level,
        unnest([month, month, date_trunc('quarter', month), date_trunc('year', month), NULL])
            AS period_start
    FROM $mrr_monthly
)
GROUP BY period_level, period_start
