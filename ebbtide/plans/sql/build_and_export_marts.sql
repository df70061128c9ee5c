SELECT mart_name, header_line, row_count, coalesce(total, 0)::DOUBLE AS control_total
FROM (
    SELECT 'metrics' AS mart_name,
        'as_of_date,active_customers,mrr,arpu,monthly_churn_rate,avg_lifetime_months,ltv,arr,'
            || 'computed_at' AS header_line,
        count(*) AS row_count, sum(mrr) AS total
    FROM $business_metrics_snapshot
    UNION ALL
    SELECT 'mrr_monthly', 'month,active_customers,mrr,arpu,mrr_mom_change,mrr_mom_pct',
        count(*), sum(mrr)
    FROM $mrr_monthly
    UNION ALL
    SELECT 'cohort_retention',
        'cohort_month,month_offset,active_customers,cohort_size,retention_pct',
        count(*), sum(active_customers)
    FROM $cohort_retention
    UNION ALL
    SELECT 'churn_by_segment', 'segment_type,segment,labeled,churned,churn_pct',
        count(*), sum(churned)
    FROM $churn_by_segment
    UNION ALL
    SELECT 'risk_distribution', 'band,score_lo,score_hi,customers,avg_churn_prob,pct_of_base',
        count(*), sum(customers)
    FROM $risk_distribution
    UNION ALL
    SELECT 'revenue_at_risk',
        'band,score_lo,active_customers,mrr_in_band,expected_monthly_revenue_at_risk',
        count(*), sum(expected_monthly_revenue_at_risk)
    FROM $revenue_at_risk
    UNION ALL
    SELECT 'high_risk_customers',
        'msno,risk_score,churn_prob,city,gender,days_to_expiry,tenure_days,auto_renew_share,'
            || 'total_paid',
        count(*), sum(risk_score)
    FROM $high_risk_customers
)
