SELECT * EXCLUDE (cutoff) FROM $features_by_cutoff WHERE cutoff = DATE '2017-02-28'
