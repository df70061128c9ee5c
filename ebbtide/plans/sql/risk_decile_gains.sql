WITH ranked AS (
    SELECT *, coalesce(monthly_value, 0) AS value,
        10 * (row_number() OVER (ORDER BY churn_prob DESC, msno) - 1) // count(*) OVER () AS tenth
    FROM $active_subscriptions
    JOIN $risk_score_bands USING (msno)
    LEFT JOIN $current_labels USING (msno)
)
SELECT *,
    sum(monthly_at_risk) OVER (ORDER BY decile) / nullif(sum(monthly_at_risk) OVER (), 0)
        AS cumulative_risk_share,
    sum(churned) OVER (ORDER BY decile) / nullif(sum(churned) OVER (), 0) AS cumulative_churn_share
FROM (
    SELECT (tenth + 1)::INTEGER AS decile, count(*) AS customers, min(churn_prob) AS min_churn_prob,
        sum(value)::DOUBLE AS mrr, sum(value * churn_prob) AS monthly_at_risk,
        count(*) FILTER (is_churn) AS churned
    FROM ranked
    GROUP BY tenth
)
