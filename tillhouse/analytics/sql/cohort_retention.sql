WITH activity AS (
    SELECT DISTINCT customer_id, month_start, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month
    FROM ${booked_facts}
),
grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(cohort_month, (SELECT max(month_start) FROM activity), INTERVAL 1 MONTH))::DATE
               AS activity_month
    FROM activity GROUP BY cohort_month
)
SELECT g.cohort_month, activity_month, date_diff('month', g.cohort_month, activity_month)::INT AS months_since,
       cohort_size, count(a.customer_id) AS active_customers, 100 * active_customers / cohort_size AS retention_pct
FROM grid g LEFT JOIN activity a ON a.cohort_month = g.cohort_month AND a.month_start = g.activity_month
GROUP BY g.cohort_month, activity_month, cohort_size
