WITH winners AS (
    SELECT *
    FROM (
        SELECT fields[1] AS msno, fields[2] AS city, fields[3] AS bd, fields[4] AS gender,
            fields[5] AS registered_via, fields[6] AS registration_init_time,
            file_name AS _source_file, line_no
        FROM $feed_records
        WHERE feed_kind = 'members' AND fields[1] <> ''
        UNION ALL BY NAME
        SELECT * FROM raw_members
    )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY msno ORDER BY line_no IS NULL, _source_file DESC, line_no DESC
    )
)
SELECT latest.*,
    CASE WHEN original.msno IS NULL THEN 'inserted'
         WHEN latest IS DISTINCT FROM original THEN 'updated'
         ELSE 'unchanged' END AS change_type,
    winners._source_file AS source_file
FROM (WITH raw_members AS (FROM winners) FROM $member_profiles) latest
JOIN winners ON winners.msno = latest.msno
LEFT JOIN $member_profiles original ON original.msno = latest.msno
