SELECT * EXCLUDE (cutoff) FROM $active_by_cutoff WHERE cutoff = DATE '2017-02-28'
