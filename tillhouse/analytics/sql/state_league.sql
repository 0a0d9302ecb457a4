SELECT b.state, count(DISTINCT b.branch_id) AS branch_count,
       count(f.transaction_id) AS txn_count, sum(f.amount) AS total_volume, avg(f.amount) AS avg_ticket,
       count(DISTINCT f.customer_id) AS unique_customers,
       count(DISTINCT (f.branch_id, f.customer_id)) FILTER (f.customer_id IS NOT NULL) AS branch_customers,
       rank() OVER (ORDER BY sum(f.amount) DESC NULLS LAST)::INT AS volume_rank,
       rank() OVER (ORDER BY count(DISTINCT f.customer_id) DESC)::INT AS customer_rank
FROM branches b LEFT JOIN ${booked_facts} f ON f.branch_id = b.branch_id
GROUP BY b.state
