SELECT transaction_id, customer_id, customer_name, amount, mean_amount, amount_z AS z_score,
       if(abs(amount_z) >= 5, 'Critical', 'High') AS severity
FROM ${scored_facts}
WHERE history_count >= 30 AND abs(amount_z) >= 3
ORDER BY abs(amount_z) DESC, transaction_id
LIMIT 200
