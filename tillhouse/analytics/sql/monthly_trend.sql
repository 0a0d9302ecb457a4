WITH months AS (
    SELECT month_start, sum(amount) AS volume, count(*) AS txn_count, count(DISTINCT customer_id) AS active_customers
    FROM ${booked_facts} GROUP BY month_start
)
SELECT year(month_start)::INT AS txn_year, month(month_start)::INT AS txn_month, monthname(month_start) AS month_name,
       volume, txn_count, active_customers,
       lag(volume, 1) OVER in_time AS prev_month_volume, lag(volume, 12) OVER in_time AS prev_year_volume,
       100 * (volume - prev_month_volume)::DOUBLE / nullif(prev_month_volume, 0) AS mom_growth_pct,
       100 * (volume - prev_year_volume)::DOUBLE / nullif(prev_year_volume, 0) AS yoy_growth_pct
FROM months
WINDOW in_time AS (ORDER BY month_start)
