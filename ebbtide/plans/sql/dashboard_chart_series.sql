SELECT unnest(['mrr_trend', 'customer_trend']) AS chart, month::VARCHAR AS category,
    unnest([mrr, active_customers::DOUBLE]) AS chart_value
FROM $mrr_monthly
UNION ALL
SELECT 'segment_churn', segment, churn_pct FROM $churn_by_segment WHERE segment_type = 'auto_renew'
UNION ALL
SELECT 'customers_by_band', score_lo::VARCHAR, customers FROM $risk_distribution
UNION ALL
SELECT 'risk_by_band', score_lo::VARCHAR, expected_monthly_revenue_at_risk FROM $revenue_at_risk
