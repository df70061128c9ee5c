SELECT band, count(*) AS scored, min(risk_score) AS min_score, max(risk_score) AS max_score,
    count(is_churn) AS labeled, count(*) FILTER (is_churn) AS churned,
    avg(is_churn::INTEGER) AS observed_churn_rate,
    avg(churn_prob) FILTER (is_churn IS NOT NULL) AS avg_labeled_prob
FROM $risk_score_bands LEFT JOIN $current_labels USING (msno)
GROUP BY band
