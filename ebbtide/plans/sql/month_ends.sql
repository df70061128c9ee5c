-- The last day of every month of the billing history.
SELECT last_day(first_day::DATE) AS cutoff
FROM range(DATE '2015-01-01', DATE '2017-04-01', INTERVAL 1 MONTH) months(first_day)
