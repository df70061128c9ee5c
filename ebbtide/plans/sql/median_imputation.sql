WITH inputs AS (FROM $numeric_inputs WHERE cutoff = DATE '2017-02-28')
SELECT msno, feature_name, coalesce(value, middle) AS feature_value,
    if(has_nulls, value IS NULL, NULL) AS missing_flag
FROM inputs
JOIN (
    SELECT feature_name, median(value) AS middle, bool_or(value IS NULL) AS has_nulls
    FROM inputs
    WHERE is_churn IS NOT NULL
    GROUP BY feature_name
) USING (feature_name)
WHERE middle IS NOT NULL
