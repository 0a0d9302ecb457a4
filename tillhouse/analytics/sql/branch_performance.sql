SELECT b.branch_id, b.branch_name, b.city, b.state,
       count(f.transaction_id) AS txn_count, sum(f.amount) AS total_volume, avg(f.amount) AS avg_ticket,
       count(DISTINCT f.customer_id) AS unique_customers, count(DISTINCT f.account_id) AS unique_accounts,
       rank() OVER (ORDER BY sum(f.amount) DESC NULLS LAST)::INT AS volume_rank
FROM branches b LEFT JOIN ${booked_facts} f ON f.branch_id = b.branch_id
GROUP BY b.branch_id, b.branch_name, b.city, b.state
