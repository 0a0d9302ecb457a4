SELECT c.customer_id, c.first_name, c.last_name, ages.group_by_year AS age_group, c.city, c.state,
       count(f.transaction_id) AS txn_count, sum(f.amount) AS total_volume, avg(f.amount) AS avg_ticket,
       count(DISTINCT f.account_id) AS distinct_accounts, max(f.txn_day) AS last_activity,
       (DATE '2025-12-31' - max(f.txn_day))::INT AS days_idle
FROM customers c
JOIN ${customer_ages} ages ON ages.customer_id = c.customer_id
LEFT JOIN ${booked_facts} f ON f.customer_id = c.customer_id
GROUP BY ALL
