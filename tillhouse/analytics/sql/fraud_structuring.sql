SELECT customer_id, customer_name, txn_day, count(*) AS near_count, sum(amount) AS near_volume, 'High' AS risk_tier
FROM ${booked_facts}
WHERE amount BETWEEN 9000 AND 9999
GROUP BY ALL
HAVING count(*) >= 3
