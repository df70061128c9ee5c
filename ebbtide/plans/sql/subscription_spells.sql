WITH gaps AS (
    SELECT *, start_d - max(end_d) OVER (
        PARTITION BY msno ORDER BY start_d - DATE '1970-01-01'
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS gap
    FROM $subscription_coverage
), numbered AS (
    SELECT *, count(DISTINCT if(gap <= 30, NULL, start_d))
        OVER (PARTITION BY msno ORDER BY start_d)::INTEGER AS spell_no
    FROM gaps
)
SELECT msno, spell_no, min(start_d) AS spell_start, max(end_d) AS spell_end,
    count(*) AS n_intervals,
    (min(start_d) - lag(max(end_d)) OVER (PARTITION BY msno ORDER BY spell_no))::INTEGER AS gap_days
FROM numbered
GROUP BY msno, spell_no
