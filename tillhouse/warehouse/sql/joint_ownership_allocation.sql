WITH shares AS (
    SELECT h.*, a.balance, count(*) OVER (PARTITION BY h.account_id) AS holders,
           (SELECT coalesce(sum(amount), 0) FROM bank_transactions t WHERE t.account_id = h.account_id) AS volume
    FROM account_customers h JOIN accounts a ON a.account_id = h.account_id
)
SELECT customer_id, count(*) AS accounts_held, count(*) FILTER (holders > 1) AS shared_accounts,
       count(*) FILTER (holder_role = 'Primary') AS primary_accounts,
       sum(volume::DOUBLE / holders) AS allocated_volume, sum(balance::DOUBLE / holders) AS allocated_balance
FROM shares
GROUP BY customer_id
