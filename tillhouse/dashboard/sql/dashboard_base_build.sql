SELECT t.transaction_id, t.transaction_date, t.transaction_type, t.amount, t.account_id, a.account_type,
       a.status AS account_status, a.customer_id, a.branch_id, c.state AS customer_state,
       ages.group_by_days AS age_group, b.branch_name, b.state AS branch_state,
       year(t.transaction_date)::INT AS txn_year, quarter(t.transaction_date)::INT AS txn_quarter,
       date_trunc('month', t.transaction_date)::DATE AS month_start, monthname(t.transaction_date) AS month_name,
       hour(t.transaction_date)::INT AS txn_hour, isodow(t.transaction_date) >= 6 AS is_weekend
FROM bank_transactions t
LEFT JOIN accounts a ON a.account_id = t.account_id
LEFT JOIN customers c ON c.customer_id = a.customer_id
LEFT JOIN ${customer_ages} ages ON ages.customer_id = a.customer_id
LEFT JOIN branches b ON b.branch_id = a.branch_id
