SELECT msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid,
    is_auto_renew, transaction_date, membership_expire_date, is_cancel, _source_file, bad_column
FROM $parsed_transactions
WHERE bad_column IS NOT NULL
