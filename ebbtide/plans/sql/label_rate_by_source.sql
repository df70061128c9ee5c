SELECT _source_file AS source_file, count(*) AS row_count, count(is_churn) AS labeled,
    count(*) FILTER (is_churn = '1') AS churned, churned / nullif(labeled, 0) AS churn_rate
FROM raw_train
GROUP BY _source_file
