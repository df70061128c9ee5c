SELECT * EXCLUDE (base), (20000 * customers + base) // (2 * base) / 100 AS pct_of_base
FROM (
    SELECT band, score_lo, score_hi, count(*) AS customers,
        round(avg(churn_prob), 4) AS avg_churn_prob, sum(count(*)) OVER () AS base
    FROM $risk_score_bands
    GROUP BY band, score_lo, score_hi
)
