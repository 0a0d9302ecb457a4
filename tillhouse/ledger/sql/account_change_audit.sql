SELECT account_id, if(o.status IS NULL, 'INSERT', if(n.status IS NULL, 'DELETE', 'UPDATE')) AS change_type,
       o.balance AS old_balance, n.balance AS new_balance, o.status AS old_status, n.status AS new_status
FROM accounts_prior o FULL JOIN accounts n USING (account_id)
WHERE o.balance IS DISTINCT FROM n.balance OR o.status IS DISTINCT FROM n.status
