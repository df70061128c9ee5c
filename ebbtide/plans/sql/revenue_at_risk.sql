SELECT band, score_lo, count(*) AS active_customers,
    round(sum(monthly_value))::DOUBLE AS mrr_in_band,
    round(sum(monthly_value * churn_prob)) AS expected_monthly_revenue_at_risk
FROM $active_subscriptions JOIN $risk_score_bands USING (msno)
GROUP BY band, score_lo
