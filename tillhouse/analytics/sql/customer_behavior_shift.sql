WITH periods AS (
    SELECT customer_id, customer_name,
           sum(amount) FILTER (txn_day >= DATE '2025-12-01') AS recent_volume,
           30 * avg(amount) FILTER (txn_day < DATE '2025-12-01') AS expected_volume
    FROM ${booked_facts} GROUP BY ALL
)
SELECT *, recent_volume / expected_volume AS volume_ratio,
       if(volume_ratio >= 3, 'Surge', if(volume_ratio <= 0.3, 'Drop', 'Normal')) AS behavior_change
FROM periods
WHERE recent_volume IS NOT NULL AND expected_volume > 0
