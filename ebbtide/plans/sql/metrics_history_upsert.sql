WITH first_file AS (SELECT * FROM raw_transactions WHERE _source_file = 'transactions.csv')
SELECT *, 1 AS run_no
FROM (WITH raw_transactions AS (FROM first_file) FROM $metrics_by_cutoff)
WHERE as_of_date < DATE '2017-02-28'
UNION ALL
SELECT *, 2 FROM $metrics_by_cutoff WHERE as_of_date >= DATE '2017-02-28'
