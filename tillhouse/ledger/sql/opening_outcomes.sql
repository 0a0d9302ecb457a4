-- What becomes of each request to open an account, without the new account's number.
SELECT DISTINCT request_id, r.customer_id, r.branch_id, account_type,
       CASE WHEN c.customer_id IS NULL THEN 'unknown_customer' WHEN b.branch_id IS NULL THEN 'unknown_branch'
            WHEN account_type IN ('Checking', 'Savings', 'Credit') THEN 'opened' ELSE 'invalid_type' END AS outcome,
       if(outcome = 'opened', coalesce(amount, 0), NULL) AS opening_balance,
       if(outcome = 'opened', requested_at::DATE, NULL) AS open_date, opening_balance > 0 AS has_deposit
FROM service_requests r
LEFT JOIN customers c ON c.customer_id = r.customer_id
LEFT JOIN branches b ON b.branch_id = r.branch_id
WHERE request_type = 'OpenAccount'
