-- The numeric model inputs at both cutoffs in long form.
SELECT *
FROM (
    SELECT cutoff, msno, is_churn, COLUMNS(
        * EXCLUDE (cutoff, msno, is_churn, gender, city, registered_via, last_payment_method)
    )::DOUBLE
    FROM $features_by_cutoff
) UNPIVOT INCLUDE NULLS (value FOR feature_name IN (COLUMNS(* EXCLUDE (cutoff, msno, is_churn))))
