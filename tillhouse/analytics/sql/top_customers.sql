SELECT row_number() OVER (ORDER BY sum(amount) DESC, customer_id)::INT AS list_position,
       customer_id, first_name, last_name, state, count(*) AS txn_count, sum(amount) AS total_volume
FROM ${booked_facts} JOIN customers USING (customer_id)
WHERE transaction_type IN ('Deposit', 'Transfer')
GROUP BY customer_id, first_name, last_name, state
QUALIFY list_position <= 10
