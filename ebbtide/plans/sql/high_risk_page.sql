SELECT msno, risk_score, churn_prob, gender, city, days_to_expiry, auto_renew_share, actual_is_churn
FROM $customer_risk_profiles
WHERE risk_score >= 80
ORDER BY churn_prob DESC, msno
LIMIT 50
