SELECT expiry_month, if(is_auto_renew, 'auto', 'manual') AS billing_mode,
    count(*) AS due_customers, count(*) FILTER (is_churn) AS churned,
    count(*) FILTER (renewal_date > expire_date) AS late_renewals,
    churned / due_customers AS churn_rate,
    due_customers / nullif(churned, 0) AS avg_lifetime_months
FROM $renewal_gap_labels
GROUP BY expiry_month, billing_mode
