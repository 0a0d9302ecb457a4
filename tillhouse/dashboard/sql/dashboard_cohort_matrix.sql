SELECT cohort_month, cohort_size, list(retention_pct ORDER BY months_since) AS retention_pct
FROM ${cohort_retention}
GROUP BY cohort_month, cohort_size
