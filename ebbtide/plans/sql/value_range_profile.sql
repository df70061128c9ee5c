SELECT column_name,
    count(*) FILTER (cell IS NULL) AS null_rows,
    count(*) FILTER (cell IS NOT NULL AND number IS NULL) AS unparsable_rows,
    count(*) FILTER (number < low) AS below_rows,
    count(*) FILTER (number BETWEEN low AND high) AS inside_rows,
    count(*) FILTER (number > high) AS above_rows,
    min(number) AS min_value,
    max(number) AS max_value
FROM (
    SELECT *, if(regexp_full_match(cell, '-?[0-9]{1,18}'), try_cast(cell AS BIGINT), NULL) AS number
    FROM $staged_cells
)
JOIN (VALUES
    ('bd', 1, 100),
    ('payment_plan_days', 1, 450),
    ('plan_list_price', 0, 2000),
    ('actual_amount_paid', 0, 2000),
    ('transaction_date', 20150101, 20170331),
    ('membership_expire_date', 20150101, 20181231)
) ranges(column_name, low, high) USING (column_name)
GROUP BY column_name
