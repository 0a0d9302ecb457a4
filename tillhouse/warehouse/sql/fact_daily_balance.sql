SELECT strftime(day, '%Y%m%d')::INT AS snapshot_date_key, account_id, customer_id, branch_id,
       balance AS end_of_day_balance
FROM ${balance_history}
WHERE day >= DATE '2025-10-01'
