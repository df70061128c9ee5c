SELECT msno, risk_score, churn_prob, city, gender, days_to_expiry, tenure_days, auto_renew_share,
    total_paid
FROM $customer_risk_profiles
WHERE risk_score IS NOT NULL
ORDER BY churn_prob DESC, msno
LIMIT 200
