SELECT msno, city,
    row_number() OVER (PARTITION BY city ORDER BY monthly_value::DOUBLE * churn_prob DESC, msno)
        AS city_rank,
    risk_score, monthly_value, membership_expire_date,
    monthly_value::DOUBLE * churn_prob AS expected_loss,
    coalesce(last_auto_renew = 0, false) AS offer_auto_renew
FROM $active_subscriptions
JOIN $risk_score_bands USING (msno)
JOIN $customer_features USING (msno)
WHERE monthly_value IS NOT NULL AND membership_expire_date <= DATE '2017-03-31'
