-- The typed profile of every member.
SELECT msno,
    if(regexp_full_match(city, '[0-9]+'), try_cast(city AS SMALLINT), NULL) AS city,
    if(regexp_full_match(bd, '0*([1-9][0-9]?|100)'), try_cast(bd AS SMALLINT), NULL) AS bd_clean,
    if(length(gender) > 0, gender, NULL) AS gender,
    if(regexp_full_match(registered_via, '[0-9]+'), try_cast(registered_via AS SMALLINT), NULL)
        AS registered_via,
    if(regexp_full_match(registration_init_time, '[0-9]{8}')
           AND registration_init_time NOT LIKE '0000%',
       try_strptime(registration_init_time, '%Y%m%d')::DATE, NULL) AS registration_date
FROM raw_members
