SELECT customer_state, account_type, count(DISTINCT account_id) AS account_count, sum(amount) AS total_volume,
       rank() OVER (PARTITION BY customer_state ORDER BY sum(amount) DESC)::INT AS rank_in_state
FROM ${booked_facts}
GROUP BY customer_state, account_type
