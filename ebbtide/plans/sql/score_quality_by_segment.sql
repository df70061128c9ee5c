SELECT segment_type, segment, count(*) AS pairs, count(*) FILTER (is_churn) AS positives,
    positives / pairs AS base_rate,
    (sum(mid_rank) FILTER (is_churn) - positives * (positives + 1) / 2)
        / nullif(positives * (pairs - positives), 0) AS roc_auc,
    avg(precision_here) FILTER (is_churn) AS average_precision,
    avg(churn_prob) AS avg_churn_prob, avg((churn_prob - is_churn::INTEGER) ** 2) AS brier
FROM (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        avg(is_churn::INTEGER) OVER falling AS precision_here
    FROM $customer_segments JOIN $risk_score_bands USING (msno)
    WHERE is_churn IS NOT NULL
    WINDOW rising AS (PARTITION BY segment_type, segment ORDER BY churn_prob),
        falling AS (PARTITION BY segment_type, segment ORDER BY churn_prob DESC)
)
GROUP BY segment_type, segment
