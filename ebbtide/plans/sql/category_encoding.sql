WITH inputs AS (
    SELECT msno, is_churn,
        unnest(['gender', 'city', 'registered_via', 'last_payment_method']) AS feature_name,
        coalesce(
            unnest([gender, city::VARCHAR, registered_via::VARCHAR, last_payment_method::VARCHAR]),
            'NA'
        ) AS level_text
    FROM $customer_features
), levels AS (
    SELECT feature_name, level_text, count(is_churn) AS fit_rows FROM inputs GROUP BY ALL
)
SELECT msno, feature_name, level_text,
    CASE WHEN fit_rows >= 50 THEN 'frequent' WHEN fit_rows > 0 THEN 'infrequent' ELSE 'unseen' END
        AS level_kind,
    if(fit_rows = 0, NULL, (
        SELECT count(*) FROM levels ahead
        WHERE ahead.feature_name = own.feature_name AND ahead.fit_rows >= 50
            AND (own.fit_rows < 50 OR ahead.level_text < own.level_text)
    ))::INTEGER AS slot
FROM inputs JOIN levels own USING (feature_name, level_text)
