SELECT f.transaction_id, strftime(f.transaction_date, '%Y%m%d')::INT AS date_key, f.account_id,
       a.customer_id, a.branch_id, f.transaction_type, f.amount
FROM ${clean_feed} f
JOIN accounts a ON a.account_id = f.account_id
JOIN customers c ON c.customer_id = a.customer_id
JOIN branches b ON b.branch_id = a.branch_id
WHERE f.transaction_id IS NOT NULL AND f.transaction_id NOT IN (SELECT transaction_id FROM ${booked_facts})
