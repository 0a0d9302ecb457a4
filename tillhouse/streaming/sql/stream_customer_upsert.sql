SELECT customer_id, first_name, last_name, city, state, change_id, changed_at
FROM (FROM customers UNION ALL BY NAME FROM customer_changes)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
