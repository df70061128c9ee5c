SELECT cutoff AS month_end,
    coalesce(sum(previous_value), 0)::DECIMAL(28, 4) AS opening_mrr,
    sum(if(state_name = 'new', value, 0))::DECIMAL(28, 4) AS new_mrr,
    sum(if(state_name = 'returned', value, 0))::DECIMAL(28, 4) AS reactivation_mrr,
    sum(if(state_name = 'kept', greatest(value - previous_value, 0), 0))::DECIMAL(28, 4)
        AS expansion_mrr,
    sum(if(state_name = 'kept', greatest(previous_value - value, 0), 0))::DECIMAL(28, 4)
        AS contraction_mrr,
    sum(if(state_name = 'lapsed', previous_value, 0))::DECIMAL(28, 4) AS churned_mrr,
    coalesce(sum(value), 0)::DECIMAL(28, 4) AS closing_mrr,
    count(*) FILTER (state_name = 'new') AS new_customers,
    count(*) FILTER (state_name = 'returned') AS reactivated_customers,
    count(*) FILTER (state_name = 'lapsed') AS churned_customers
FROM $month_ends LEFT JOIN $customer_month_ends USING (cutoff)
GROUP BY cutoff
