SELECT msno, risk_score, churn_prob, scored_at, is_churn AS actual_is_churn, gender, bd_clean,
    city, registered_via, account_age_days, n_tx, tenure_days, recency_days, auto_renew_share,
    n_cancels, total_paid, avg_monthly_value, days_to_expiry
FROM $customer_features LEFT JOIN $risk_score_bands USING (msno)
