SELECT msno, churn_prob, round_even(1 + 99 * churn_prob, 0)::SMALLINT AS risk_score, scored_at,
    ((risk_score + 9) // 10)::INTEGER AS band, band * 10 - 9 AS score_lo, band * 10 AS score_hi
FROM prior_scores
WHERE churn_prob BETWEEN 0 AND 1
