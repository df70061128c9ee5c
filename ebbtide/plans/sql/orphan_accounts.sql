SELECT reference_name, msno, count(*) AS orphan_rows
FROM (
    SELECT 'transactions_members' AS reference_name, msno
    FROM raw_transactions ANTI JOIN raw_members USING (msno)
    UNION ALL
    SELECT 'labels_transactions', msno FROM raw_train ANTI JOIN raw_transactions USING (msno)
    UNION ALL
    SELECT 'labels_members', msno FROM raw_train ANTI JOIN raw_members USING (msno)
    UNION ALL
    SELECT 'scores_transactions', msno FROM prior_scores ANTI JOIN raw_transactions USING (msno)
)
GROUP BY reference_name, msno
