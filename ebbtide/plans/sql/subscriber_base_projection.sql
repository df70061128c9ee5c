WITH RECURSIVE observed AS MATERIALIZED (
    SELECT *, lead(state_name) OVER (PARTITION BY msno ORDER BY cutoff) AS next_state
    FROM $customer_month_ends
), states AS MATERIALIZED (
    SELECT state_name, count(*) FILTER (cutoff = DATE '2017-02-28') AS customers,
        coalesce(avg(value) FILTER (cutoff <= DATE '2017-02-28'), 0) AS mean_value
    FROM (SELECT unnest(['new', 'kept', 'returned', 'lapsed', 'dormant']) AS state_name)
    LEFT JOIN observed USING (state_name)
    GROUP BY state_name
), shares AS MATERIALIZED (
    SELECT state_name, coalesce(next_state, state_name) AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY state_name) AS share
    FROM states LEFT JOIN (FROM observed WHERE cutoff < DATE '2017-02-28') USING (state_name)
    GROUP BY state_name, next_state
), projected(months_ahead, state_name, expected) AS (
    SELECT 0, state_name, customers::DOUBLE FROM states
    UNION ALL
    SELECT months_ahead + 1, target, sum(expected * share)
    FROM projected JOIN shares USING (state_name)
    WHERE months_ahead < 24
    GROUP BY months_ahead, target
)
SELECT months_ahead::INTEGER AS months_ahead, state_name,
    coalesce(expected, 0) AS expected_customers, expected_customers * mean_value AS expected_mrr
FROM (SELECT *, unnest(range(25)) AS months_ahead FROM states)
LEFT JOIN projected USING (months_ahead, state_name)
