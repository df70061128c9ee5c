SELECT month_end, opening_mrr,
    (opening_mrr - contraction_mrr - churned_mrr) / nullif(opening_mrr, 0) AS gross_retention,
    (closing_mrr - new_mrr - reactivation_mrr) / nullif(opening_mrr, 0) AS net_retention,
    (new_mrr + reactivation_mrr + expansion_mrr) / nullif(contraction_mrr + churned_mrr, 0)
        AS quick_ratio
FROM $mrr_movements
