SELECT feature_name,
    avg((value IS NULL)::INTEGER) FILTER (is_before) AS null_share_before,
    avg((value IS NULL)::INTEGER) FILTER (NOT is_before) AS null_share_after,
    avg(value) FILTER (is_before) AS mean_before,
    avg(value) FILTER (NOT is_before) AS mean_after,
    max(abs(cdf_before - cdf_after)) AS max_cdf_gap
FROM (
    SELECT *,
        count(value) FILTER (is_before) OVER so_far
            / nullif(count(value) FILTER (is_before) OVER feature, 0) AS cdf_before,
        count(value) FILTER (NOT is_before) OVER so_far
            / nullif(count(value) FILTER (NOT is_before) OVER feature, 0) AS cdf_after
    FROM (SELECT *, cutoff = DATE '2017-01-31' AS is_before FROM $numeric_inputs)
    WHERE cutoff <= DATE '2017-02-28'
    WINDOW feature AS (PARTITION BY feature_name),
        so_far AS (PARTITION BY feature_name ORDER BY round(value, 6))
)
GROUP BY feature_name
