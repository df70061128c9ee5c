SELECT count(*) FILTER (files = 2) AS shared_ids,
    count(*) FILTER (files = 1 AND file = 'train.csv') AS only_first,
    count(*) FILTER (files = 1 AND file = 'train_v2.csv') AS only_second,
    count(*) FILTER (texts = 2) AS conflicts,
    conflicts / nullif(shared_ids, 0) AS conflict_share
FROM (
    SELECT count(*) AS files, min(_source_file) AS file, count(DISTINCT is_churn) AS texts
    FROM raw_train
    WHERE _source_file IN ('train.csv', 'train_v2.csv')
    GROUP BY msno
)
