-- Each customer's last transaction as of every month end.
SELECT *
FROM $clean_transactions JOIN $month_ends ON transaction_date <= cutoff
QUALIFY 1 = row_number() OVER (
    PARTITION BY msno, cutoff
    ORDER BY transaction_date DESC, membership_expire_date DESC NULLS LAST,
        is_cancel DESC NULLS LAST, actual_amount_paid DESC NULLS LAST,
        payment_plan_days DESC NULLS LAST, payment_method_id DESC NULLS LAST,
        is_auto_renew DESC NULLS LAST
)
