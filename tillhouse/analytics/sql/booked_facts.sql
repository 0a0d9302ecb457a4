-- Transactions whose account, customer and branch all exist.
SELECT t.*, a.customer_id, a.branch_id, a.account_type,
       t.transaction_date::DATE AS txn_day,
       date_trunc('month', t.transaction_date)::DATE AS month_start,
       isodow(t.transaction_date) >= 6 AS is_weekend,
       c.first_name || ' ' || c.last_name AS customer_name,
       c.state AS customer_state, c.date_of_birth,
       b.branch_name, b.state AS branch_state
FROM bank_transactions t
JOIN accounts a ON a.account_id = t.account_id
JOIN customers c ON c.customer_id = a.customer_id
JOIN branches b ON b.branch_id = a.branch_id
