-- The ROC area comes from the rank sum of the positives.
SELECT count(*) AS pairs, count(*) FILTER (is_churn) AS positives,
    positives / nullif(pairs, 0) AS base_rate,
    (sum(mid_rank) FILTER (is_churn) - positives * (positives + 1) / 2)
        / nullif(positives * (pairs - positives), 0) AS roc_auc,
    avg(precision_here) FILTER (is_churn) AS average_precision
FROM (
    SELECT is_churn,
        (rank() OVER (ORDER BY churn_prob) + count(*) OVER (ORDER BY churn_prob)) / 2 AS mid_rank,
        avg(is_churn::INTEGER) OVER (ORDER BY churn_prob DESC) AS precision_here
    FROM $labeled_pairs
)
