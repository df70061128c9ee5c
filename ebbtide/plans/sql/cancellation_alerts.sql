WITH bills AS $clean_transactions, alerts AS (
    SELECT DISTINCT msno, transaction_date AS cancel_date
    FROM bills
    WHERE is_cancel AND transaction_date IS NOT NULL
)
SELECT alerts.*, risk_score, coalesce(risk_score >= 80, false) AS high_risk, (
    SELECT min(transaction_date) FROM bills
    WHERE bills.msno = alerts.msno AND NOT is_cancel
        AND transaction_date BETWEEN cancel_date AND cancel_date + 30
) AS winback_date
FROM alerts
LEFT JOIN $risk_score_bands scores ON scores.msno = alerts.msno AND scored_at::DATE <= cancel_date
