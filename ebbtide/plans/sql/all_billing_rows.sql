-- The staged billing rows together with the delivered ones that name an account.
SELECT * FROM raw_transactions
UNION ALL BY NAME
SELECT * EXCLUDE (line_no) FROM $stage_feed_transactions WHERE msno <> ''
