SELECT file_name, feed_kind,
    bool_or(is_header AND fields IS NOT DISTINCT FROM names) AS header_ok,
    count(*) FILTER (NOT is_header) AS expected_rows,
    count(*) FILTER (NOT is_header AND len(fields) IS DISTINCT FROM len(names)) AS bad_rows,
    header_ok AND bad_rows = 0 AS accepted
FROM $feed_fields
JOIN (VALUES
    ('members', ['msno', 'city', 'bd', 'gender', 'registered_via', 'registration_init_time']),
    ('transactions', [
        'msno', 'payment_method_id', 'payment_plan_days', 'plan_list_price', 'actual_amount_paid',
        'is_auto_renew', 'transaction_date', 'membership_expire_date', 'is_cancel'
    ])
) headers(feed_kind, names) USING (feed_kind)
GROUP BY file_name, feed_kind
