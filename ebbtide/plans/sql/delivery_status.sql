SELECT file_name, feed_kind, accepted, if(accepted, expected_rows, 0) AS loaded_rows,
    if(accepted, 0, expected_rows + 1) AS quarantined_lines
FROM $feed_file_audit
