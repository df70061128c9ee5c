SELECT *, 'NTD' AS currency, 500::DOUBLE AS assumed_cac, round_even(ltv / 500, 2) AS ltv_to_cac
FROM $business_metrics_snapshot
