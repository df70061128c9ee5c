SELECT segment_type, segment, customers, active_customers, mrr,
    sign(units) * ((abs(units) + 50 * valued) // nullif(100 * valued, 0)) / 100 AS arpu,
    rate AS monthly_churn_rate, 1 / nullif(rate, 0) AS avg_lifetime_months,
    arpu * avg_lifetime_months AS ltv, mrr * 12 AS arr, monthly_at_risk
FROM (
    SELECT segment_type, segment, count(*) AS customers,
        count(transaction_date) AS active_customers, round(sum(monthly_value))::DOUBLE AS mrr,
        (sum(monthly_value) * 10000)::HUGEINT AS units, count(monthly_value) AS valued,
        avg(is_churn::INTEGER) AS rate, sum(monthly_value * churn_prob) AS monthly_at_risk
    FROM $customer_segments
    LEFT JOIN $active_subscriptions USING (msno)
    LEFT JOIN $risk_score_bands USING (msno)
    GROUP BY segment_type, segment
)
