SELECT f.landing_id, f.landing_id AS transaction_key, f.transaction_id,
       strftime(f.transaction_date, '%Y%m%d')::INT AS date_key, a.account_id, c.customer_id, b.branch_id,
       b.state AS branch_state, c.group_by_days AS age_group, f.transaction_type, f.amount
FROM ${clean_feed} f
LEFT JOIN accounts a ON a.account_id = f.account_id
LEFT JOIN ${customer_ages} c ON c.customer_id = a.customer_id
LEFT JOIN branches b ON b.branch_id = a.branch_id
WHERE EXISTS (FROM accounts) AND EXISTS (FROM customers) AND EXISTS (FROM branches)
