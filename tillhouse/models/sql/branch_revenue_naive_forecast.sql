WITH lines AS (
    SELECT branch_id, branch_name, series_months, max(month_start) AS last_month,
           avg(revenue) FILTER (place > series_months - 12) AS level,
           (avg(revenue) FILTER (place > series_months - 3) - avg(revenue) FILTER (place <= 3))
               / series_months AS slope,
           unnest(range(1, 13))::INT AS months_ahead
    FROM ${branch_revenue_series}
    WHERE series_months >= 6
    GROUP BY branch_id, branch_name, series_months
)
SELECT branch_id, months_ahead, branch_name, (last_month + to_months(months_ahead))::DATE AS month_start,
       series_months, level + months_ahead * slope AS revenue_forecast
FROM lines
