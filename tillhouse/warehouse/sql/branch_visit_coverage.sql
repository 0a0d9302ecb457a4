SELECT customer_id, count(txn_day) AS visit_count, count(DISTINCT branch_id) AS branches_visited,
       count(*) FILTER (txn_day BETWEEN DATE '2025-10-01' AND DATE '2025-12-31') AS quarter_visits,
       max(txn_day) AS last_visit, quarter_visits = 0 AS is_uncovered
FROM customers
LEFT JOIN (SELECT DISTINCT txn_day, customer_id, branch_id FROM ${booked_facts} WHERE channel = 'Branch')
     USING (customer_id)
GROUP BY customer_id
