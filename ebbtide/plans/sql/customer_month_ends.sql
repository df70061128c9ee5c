-- Every month end of each customer from their first active one, with their state and value.
WITH active AS $active_by_cutoff
SELECT *, lag(value, 1, 0) OVER months AS previous_value,
    CASE WHEN cutoff = first_cutoff THEN 'new'
         WHEN is_active AND lag(is_active) OVER months THEN 'kept'
         WHEN is_active THEN 'returned'
         WHEN lag(is_active) OVER months THEN 'lapsed'
         ELSE 'dormant' END AS state_name
FROM (
    SELECT msno, cutoff, first_cutoff, transaction_date IS NOT NULL AS is_active,
        coalesce(monthly_value, 0) AS value
    FROM (SELECT msno, min(cutoff) AS first_cutoff FROM active GROUP BY msno)
    JOIN $month_ends ON cutoff >= first_cutoff
    LEFT JOIN active USING (msno, cutoff)
)
WINDOW months AS (PARTITION BY msno ORDER BY cutoff)
