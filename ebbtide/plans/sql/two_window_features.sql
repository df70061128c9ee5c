SELECT cutoff + 1 AS churn_window, * EXCLUDE (cutoff)
FROM $features_by_cutoff
WHERE is_churn IS NOT NULL AND cutoff <= DATE '2017-02-28'
