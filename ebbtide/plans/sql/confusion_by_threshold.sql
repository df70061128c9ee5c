SELECT threshold_pct::INTEGER AS threshold_pct,
    count(*) FILTER (churn_prob < threshold_pct / 100 AND NOT is_churn) AS tn,
    count(*) FILTER (churn_prob >= threshold_pct / 100 AND NOT is_churn) AS fp,
    count(*) FILTER (churn_prob < threshold_pct / 100 AND is_churn) AS fn,
    count(*) FILTER (churn_prob >= threshold_pct / 100 AND is_churn) AS tp
FROM range(101) thresholds(threshold_pct) LEFT JOIN $labeled_pairs ON true
GROUP BY threshold_pct
