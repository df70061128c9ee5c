-- Every line of a delivered file of a known kind, with its field values if it is well formed.
SELECT file_name, line_no, split_part(file_name, '_', 1) AS feed_kind,
    line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
    if(regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+'),
       [CASE WHEN field LIKE ',"%' THEN replace(field[3:-2], '""', '"')
             ELSE nullif(field[2:], '') END
        FOR field IN regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^",]*)')],
       NULL) AS fields
FROM feed_lines
WHERE starts_with(file_name, 'transactions_') OR starts_with(file_name, 'members_')
