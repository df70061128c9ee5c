SELECT mart_name, calendar_date, year(calendar_date)::INTEGER AS year_no,
    month(calendar_date)::INTEGER AS month_no, monthname(calendar_date) AS month_name,
    quarter(calendar_date)::INTEGER AS quarter_no, 'Qtr ' || quarter_no AS quarter_name,
    day(calendar_date)::INTEGER AS day_no
FROM (
    SELECT mart_name, unnest(generate_series(
        make_date(year(min(day)), 1, 1), make_date(year(max(day)), 12, 31), INTERVAL 1 DAY
    ))::DATE AS calendar_date
    FROM (
        SELECT 'metrics' AS mart_name, DATE '2017-02-28' AS day
        UNION ALL SELECT 'mrr_monthly', month FROM $mrr_monthly
        UNION ALL SELECT 'cohort_retention', cohort_month FROM $cohort_retention
    )
    GROUP BY mart_name
)
