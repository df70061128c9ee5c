-- Each customer's subscription in force at every month end.
SELECT *
FROM $subscription_value
JOIN $month_ends ON cutoff >= transaction_date AND cutoff < membership_expire_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY msno, cutoff
    ORDER BY transaction_date DESC, membership_expire_date DESC, monthly_value DESC NULLS LAST
)
