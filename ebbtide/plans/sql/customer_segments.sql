-- Each feature row in its five segments.
SELECT msno, is_churn,
    unnest(['city', 'registered_via', 'gender', 'auto_renew', 'plan_length']) AS segment_type,
    unnest([
        city::VARCHAR,
        registered_via::VARCHAR,
        coalesce(gender, 'unknown'),
        if(auto_renew_share >= 0.5, 'mostly auto-renew', 'mostly manual'),
        if(avg_plan_days <= 31, '1-monthly', if(avg_plan_days <= 100, '2-quarterly', '3-long-term'))
    ]) AS segment
FROM $customer_features
