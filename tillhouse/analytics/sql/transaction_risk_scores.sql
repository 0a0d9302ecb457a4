SELECT transaction_id, customer_id, amount, amount_z, is_near_limit, is_weekend, risk_score
FROM ${scored_facts}
