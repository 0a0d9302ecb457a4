SELECT branch_id, transaction_date::DATE AS txn_day, count(*) AS txn_count, sum(amount) AS total_volume,
       sum(if(transaction_type = 'Deposit', amount, 0)) AS deposit_volume,
       sum(if(transaction_type = 'Withdrawal', amount, 0)) AS withdrawal_volume
FROM bank_transactions JOIN accounts USING (account_id)
GROUP BY 1, 2
