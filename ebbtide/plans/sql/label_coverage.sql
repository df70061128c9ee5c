SELECT _source_file AS source_file, count(DISTINCT msno) AS labeled_ids,
    count(DISTINCT msno) FILTER (unbilled) AS without_transactions,
    count(DISTINCT msno) FILTER (no_profile) AS without_profile,
    count(DISTINCT msno) FILTER (unbilled AND no_profile) AS without_both
FROM (
    SELECT *, msno NOT IN (SELECT msno FROM raw_transactions) AS unbilled,
        msno NOT IN (SELECT msno FROM raw_members) AS no_profile
    FROM raw_train
)
GROUP BY ROLLUP (_source_file)
