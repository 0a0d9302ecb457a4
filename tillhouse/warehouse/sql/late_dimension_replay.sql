SELECT t.transaction_id, t.account_id, t.amount, if(p.account_id IS NULL, 'account', 'customer') AS first_gap,
       coalesce(known.customer_id, -1) AS customer_id
FROM bank_transactions t
LEFT JOIN accounts_prior p ON p.account_id = t.account_id
LEFT JOIN customers c ON c.customer_id = p.customer_id
LEFT JOIN accounts a ON a.account_id = t.account_id
LEFT JOIN (SELECT customer_id FROM customers UNION SELECT customer_id FROM customer_changes) known
       ON known.customer_id = coalesce(a.customer_id, p.customer_id)
WHERE c.customer_id IS NULL
