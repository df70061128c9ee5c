SELECT table_name, column_name, count(*) AS row_count,
    count(*) - count(nullif(cell, '')) AS missing_rows,
    missing_rows / count(*) AS missing_share,
    count(DISTINCT nullif(cell, '')) AS distinct_values,
    min(nullif(cell, '')) AS min_text,
    max(nullif(cell, '')) AS max_text
FROM $staged_cells
GROUP BY table_name, column_name
