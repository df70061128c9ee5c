WITH bills AS $clean_transactions, outcomes AS (
    SELECT cancel_date, cancel_date + 30 <= DATE '2017-03-31' AS is_complete,
        bool_or(transaction_date = cancel_date) AS same_day,
        min(nullif(transaction_date - cancel_date, 0)) AS waited
    FROM (SELECT DISTINCT msno, transaction_date AS cancel_date FROM bills WHERE is_cancel) ended
    LEFT JOIN (FROM bills WHERE NOT is_cancel) bought
        ON bought.msno = ended.msno AND transaction_date BETWEEN cancel_date AND cancel_date + 30
    WHERE cancel_date IS NOT NULL
    GROUP BY ended.msno, cancel_date
)
SELECT date_trunc('month', cancel_date)::DATE AS cancel_month, count(*) AS cancellations,
    count(*) FILTER (same_day) AS same_day_purchases,
    count(*) FILTER (is_complete) AS complete_windows,
    count(waited) FILTER (is_complete) AS won_back,
    won_back / nullif(complete_windows, 0) AS winback_rate,
    avg(waited) FILTER (is_complete) AS avg_days_to_winback
FROM outcomes
GROUP BY cancel_month
