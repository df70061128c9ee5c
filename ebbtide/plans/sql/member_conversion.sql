SELECT year(registration_date)::INTEGER AS registration_year, registered_via,
    count(*) AS members, count(*) FILTER (billed) AS customers,
    avg(billed::INTEGER) AS conversion_rate,
    avg(first_date - registration_date) AS avg_days_to_first_tx
FROM (SELECT *, msno IN (SELECT msno FROM raw_transactions) AS billed FROM $member_profiles)
LEFT JOIN $customer_cohorts USING (msno)
GROUP BY ALL
