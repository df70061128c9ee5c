SELECT cohort_month, cohort_size,
    max(retention_pct) FILTER (month_offset = 0) AS m0,
    max(retention_pct) FILTER (month_offset = 1) AS m1,
    max(retention_pct) FILTER (month_offset = 2) AS m2,
    max(retention_pct) FILTER (month_offset = 3) AS m3,
    max(retention_pct) FILTER (month_offset = 4) AS m4,
    max(retention_pct) FILTER (month_offset = 5) AS m5,
    max(retention_pct) FILTER (month_offset = 6) AS m6,
    max(retention_pct) FILTER (month_offset = 7) AS m7,
    max(retention_pct) FILTER (month_offset = 8) AS m8,
    max(retention_pct) FILTER (month_offset = 9) AS m9,
    max(retention_pct) FILTER (month_offset = 10) AS m10,
    max(retention_pct) FILTER (month_offset = 11) AS m11,
    max(retention_pct) FILTER (month_offset = 12) AS m12,
    max(retention_pct) FILTER (month_offset = 13) AS m13,
    max(retention_pct) FILTER (month_offset = 14) AS m14,
    max(retention_pct) FILTER (month_offset = 15) AS m15,
    max(retention_pct) FILTER (month_offset = 16) AS m16,
    max(retention_pct) FILTER (month_offset = 17) AS m17,
    max(retention_pct) FILTER (month_offset = 18) AS m18
FROM $cohort_retention
GROUP BY cohort_month, cohort_size
