-- The data lines of the accepted files.
SELECT *
FROM $feed_fields
WHERE NOT is_header AND file_name IN (SELECT file_name FROM $feed_file_audit WHERE accepted)
