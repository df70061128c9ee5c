WITH intervals AS (
    SELECT cutoff, msno, coalesce(monthly_value, 0) AS covered,
        row_number() OVER (
            PARTITION BY cutoff, msno ORDER BY start_d DESC, end_d DESC, covered DESC
        ) AS place
    FROM $subscription_coverage
    JOIN $month_ends ON start_d <= cutoff AND end_d > date_trunc('month', cutoff)
), active AS (
    SELECT cutoff, msno, coalesce(monthly_value, 0) AS in_force, 1 AS place FROM $active_by_cutoff
)
SELECT date_trunc('month', cutoff)::DATE AS month,
    coalesce(sum(covered), 0)::DECIMAL(28, 4) AS mart_mrr,
    coalesce(sum(covered) FILTER (place > 1), 0)::DECIMAL(28, 4) AS repeated_mrr,
    coalesce(sum(covered) FILTER (place = 1 AND in_force IS NULL), 0)::DECIMAL(28, 4) AS lapsed_mrr,
    coalesce(sum(in_force) FILTER (covered IS NULL), 0)::DECIMAL(28, 4) AS uncovered_mrr,
    coalesce(sum(in_force - covered), 0)::DECIMAL(28, 4) AS revalued_mrr,
    coalesce(sum(in_force), 0)::DECIMAL(28, 4) AS snapshot_mrr,
    count(covered) FILTER (place = 1) AS mart_customers,
    count(covered) FILTER (place = 1 AND in_force IS NULL) AS lapsed_customers,
    count(in_force) FILTER (covered IS NULL) AS uncovered_customers,
    count(in_force) AS snapshot_customers
FROM $month_ends
LEFT JOIN (FROM intervals FULL JOIN active USING (cutoff, msno, place)) USING (cutoff)
GROUP BY cutoff
