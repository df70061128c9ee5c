SELECT msno, given.is_churn AS given_churn, derived.is_churn AS derived_churn,
    CASE WHEN given.is_churn = derived.is_churn THEN 'agree'
         WHEN given.is_churn <> derived.is_churn THEN 'disagree'
         WHEN given.is_churn IS NULL THEN 'unlabeled'
         ELSE 'not_due' END AS verdict
FROM (SELECT * FROM $churn_labels WHERE cutoff = DATE '2017-01-31') given
FULL JOIN (SELECT * FROM $renewal_gap_labels WHERE expiry_month = DATE '2017-02-01') derived
    USING (msno)
