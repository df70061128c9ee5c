-- The feature table at the cutoffs of both churn windows, each with its own labels, and after the
-- second window with that one's labels.
WITH history AS (
    SELECT *, cutoff - transaction_date AS days_ago
    FROM $clean_transactions
    JOIN (VALUES (DATE '2017-01-31'), (DATE '2017-02-28'), (DATE '2017-03-31')) cutoffs(cutoff)
        ON transaction_date <= cutoff
), behaviour AS (
    SELECT cutoff, msno,
        count(*) AS n_tx,
        max(days_ago)::INTEGER AS tenure_days,
        min(days_ago)::INTEGER AS recency_days,
        avg(payment_plan_days) AS avg_plan_days,
        avg(actual_amount_paid) AS avg_paid,
        avg(plan_list_price::BIGINT - actual_amount_paid) AS avg_discount,
        count(DISTINCT payment_plan_days) AS n_distinct_plans,
        count(DISTINCT payment_method_id) AS n_payment_methods,
        count(*) FILTER (is_auto_renew) / count(*) AS auto_renew_share,
        count(*) FILTER (is_cancel) AS n_cancels,
        sign(n_cancels)::INTEGER AS ever_cancelled,
        sum(actual_amount_paid)::BIGINT AS total_paid,
        count(*) FILTER (actual_amount_paid = 0) AS n_promo_tx,
        avg(actual_amount_paid::BIGINT * 30 / nullif(greatest(payment_plan_days, 0), 0))
            AS avg_monthly_value
    FROM history
    GROUP BY cutoff, msno
)
SELECT cutoff, msno, is_churn, bd_clean, gender, city, registered_via,
    (cutoff - registration_date)::INTEGER AS account_age_days,
    behaviour.* EXCLUDE (cutoff, msno),
    payment_plan_days AS last_plan_days, actual_amount_paid AS last_paid,
    is_auto_renew::INTEGER AS last_auto_renew, is_cancel::INTEGER AS last_is_cancel,
    payment_method_id AS last_payment_method,
    (membership_expire_date - cutoff)::INTEGER AS days_to_expiry
FROM behaviour
JOIN $last_transaction_by_cutoff USING (cutoff, msno)
LEFT JOIN $member_profiles USING (msno)
LEFT JOIN (
    FROM $churn_labels UNION ALL BY NAME
    SELECT msno, is_churn, DATE '2017-03-31' AS cutoff FROM $current_labels
) USING (cutoff, msno)
