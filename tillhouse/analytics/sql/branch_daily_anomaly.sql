WITH days AS (
    SELECT branch_id, branch_name, branch_state AS state, txn_day, sum(amount) AS daily_volume
    FROM ${booked_facts} GROUP BY ALL
),
graded AS (
    SELECT *, avg(daily_volume) OVER baseline AS rolling_mean, stddev_samp(daily_volume) OVER baseline AS rolling_std
    FROM days
    WINDOW baseline AS (PARTITION BY branch_id ORDER BY txn_day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
    QUALIFY min(daily_volume) OVER baseline < max(daily_volume) OVER baseline
)
SELECT *, (daily_volume - rolling_mean) / rolling_std AS z_score,
       CASE WHEN abs(z_score) >= 4 THEN 'Critical' WHEN abs(z_score) >= 3 THEN 'High'
            WHEN abs(z_score) >= 2 THEN 'Medium' ELSE 'Normal' END AS severity
FROM graded
