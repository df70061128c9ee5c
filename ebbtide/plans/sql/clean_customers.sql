SELECT *
FROM (SELECT msno FROM raw_transactions GROUP BY msno)
LEFT JOIN $member_profiles USING (msno)
LEFT JOIN $current_labels USING (msno)
