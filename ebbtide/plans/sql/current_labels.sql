SELECT msno, is_churn FROM $churn_labels WHERE cutoff = DATE '2017-02-28'
