SELECT fields[1] AS msno, fields[2] AS payment_method_id, fields[3] AS payment_plan_days,
    fields[4] AS plan_list_price, fields[5] AS actual_amount_paid, fields[6] AS is_auto_renew,
    fields[7] AS transaction_date, fields[8] AS membership_expire_date, fields[9] AS is_cancel,
    file_name AS _source_file, line_no
FROM $feed_records
WHERE feed_kind = 'transactions'
