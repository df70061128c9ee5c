WITH accounts AS $clean_customers, bills AS $clean_transactions
SELECT check_name, observed::BIGINT AS observed, expected::BIGINT AS expected,
    observed = expected AS passed
FROM (VALUES
    ('customer_count', (SELECT count(*) FROM accounts),
        (SELECT distinct_keys FROM $key_uniqueness_report
         WHERE table_name = 'raw_transactions' AND source_file IS NULL)),
    ('transactions_deduplicated', (SELECT count(*) FROM bills),
        (SELECT row_count - surplus_rows FROM $duplicate_profile WHERE comparison = 'typed')),
    ('customer_key_unique', (SELECT count(*) - count(DISTINCT msno) FROM accounts), 0),
    ('no_orphans', (SELECT count(*) FROM bills ANTI JOIN accounts USING (msno)), 0),
    ('age_in_range', (SELECT count(*) FROM accounts WHERE bd_clean < 1 OR bd_clean > 100), 0),
    ('gender_in_domain',
        (SELECT count(*) FROM accounts WHERE gender <> 'male' AND gender <> 'female'), 0)
) checks(check_name, observed, expected)
