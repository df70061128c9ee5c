WITH levels AS (
    SELECT cutoff, is_churn,
        unnest(['gender', 'city', 'registered_via', 'last_payment_method']) AS feature_name,
        unnest([gender, city::VARCHAR, registered_via::VARCHAR, last_payment_method::VARCHAR])
            AS level
    FROM $features_by_cutoff
), scores AS (
    SELECT cutoff, is_churn, feature_name, round(value, 6) AS score FROM $numeric_inputs
    UNION ALL
    SELECT cutoff, is_churn, feature_name,
        count(*) FILTER (is_churn) OVER alike / count(is_churn) OVER alike
    FROM levels
    WINDOW alike AS (PARTITION BY cutoff, feature_name, level)
)
SELECT cutoff AS cutoff_date, feature_name, count(score) AS n_rows,
    count(score) FILTER (is_churn) AS positives,
    (sum(mid_rank) FILTER (is_churn AND score IS NOT NULL) - positives * (positives + 1) / 2)
        / nullif(positives * (n_rows - positives), 0) AS roc_auc,
    coalesce(greatest(roc_auc, 1 - roc_auc) > 0.85, false) AS suspect
FROM (
    SELECT *, (rank() OVER input + count(*) OVER input) / 2 AS mid_rank
    FROM scores
    WHERE is_churn IS NOT NULL AND cutoff >= DATE '2017-02-28'
    WINDOW input AS (PARTITION BY cutoff, feature_name ORDER BY score NULLS LAST)
)
GROUP BY cutoff, feature_name
