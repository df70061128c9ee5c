WITH classes AS (
    SELECT row_name, hits, support,
        coalesce(hits / nullif(predicted, 0), 0) AS p,
        coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (
        SELECT unnest(['0', '1']) AS row_name, unnest([tn, tp]) AS hits,
            unnest([tn + fn, tp + fp]) AS predicted, unnest([tn + fp, tp + fn]) AS support
        FROM $confusion_by_threshold
        WHERE threshold_pct = 50
    )
), weighted AS (
    SELECT *, coalesce(support / nullif(sum(support) OVER (), 0), 0) AS w FROM classes
)
SELECT row_name, p AS precision_value, r AS recall_value, f AS f1_value, support FROM classes
UNION ALL
SELECT 'accuracy', NULL, NULL, coalesce(sum(hits) / nullif(sum(support), 0), 0),
    sum(support)::BIGINT
FROM classes
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', sum(p * w), sum(r * w), sum(f * w), sum(support)::BIGINT FROM weighted
