SELECT transaction_id, landing_id, account_id, coalesce(customer_id, -1) AS customer_id,
       coalesce(branch_id, -1) AS branch_id, transaction_type, amount, transaction_date,
       strftime(transaction_date, '%Y%m%d')::INT AS date_key,
       received_at > transaction_date + INTERVAL 24 HOUR AS is_late
FROM ${clean_feed} LEFT JOIN accounts USING (account_id)
WHERE transaction_id IS NOT NULL
