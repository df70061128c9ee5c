SELECT active_customers, mrr, arpu, monthly_churn_rate, avg_lifetime_months, ltv, arr,
    1 - monthly_churn_rate AS retention_rate,
    floor(active_customers * monthly_churn_rate + 0.5)::BIGINT AS customers_lost,
    (SELECT max(mrr) FROM $mrr_monthly) AS peak_mrr,
    scored_customers, high_risk_count, high_risk_count / scored_customers AS high_risk_share,
    high_risk_avg_prob, monthly_at_risk, mrr_covered,
    mrr_covered - monthly_at_risk AS monthly_retained,
    monthly_at_risk / nullif(mrr_covered, 0) AS at_risk_share,
    monthly_retained / nullif(mrr_covered, 0) AS retained_share,
    12 * monthly_at_risk AS annual_at_risk
FROM $business_metrics_snapshot
POSITIONAL JOIN (
    SELECT sum(customers)::BIGINT AS scored_customers,
        (sum(customers) FILTER (band >= 9))::BIGINT AS high_risk_count,
        avg(avg_churn_prob) FILTER (band >= 9) AS high_risk_avg_prob
    FROM $risk_distribution
)
POSITIONAL JOIN (
    SELECT sum(expected_monthly_revenue_at_risk) AS monthly_at_risk, sum(mrr_in_band) AS mrr_covered
    FROM $revenue_at_risk
)
