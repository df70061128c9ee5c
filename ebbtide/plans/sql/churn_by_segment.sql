SELECT segment_type, segment, count(*) AS labeled, count(*) FILTER (is_churn) AS churned,
    (20000 * churned + labeled) // (2 * labeled) / 100 AS churn_pct
FROM $customer_segments
WHERE is_churn IS NOT NULL
GROUP BY segment_type, segment
