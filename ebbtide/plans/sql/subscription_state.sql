SELECT msno, first_date, transaction_date AS last_date, membership_expire_date, is_auto_renew,
    is_cancel,
    CASE WHEN membership_expire_date IS NULL THEN 'unknown'
         WHEN membership_expire_date > cutoff THEN 'active'
         WHEN membership_expire_date <= cutoff - 30 THEN 'churned'
         ELSE 'grace' END AS status
FROM $last_transaction_by_cutoff JOIN $customer_cohorts USING (msno)
WHERE cutoff = DATE '2017-03-31'
