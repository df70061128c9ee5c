-- The labels of both files, each under the cutoff whose following month it describes.
SELECT msno, is_churn = '1' AS is_churn, cutoff
FROM raw_train
JOIN (VALUES ('train.csv', DATE '2017-01-31'), ('train_v2.csv', DATE '2017-02-28'))
    windows(_source_file, cutoff) USING (_source_file)
WHERE is_churn IS NOT NULL
