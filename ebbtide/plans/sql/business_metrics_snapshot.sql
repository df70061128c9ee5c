SELECT * FROM $metrics_by_cutoff WHERE as_of_date = DATE '2017-02-28'
