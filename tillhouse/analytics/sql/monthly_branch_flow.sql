SELECT branch_id, branch_name, branch_state, year(txn_day)::INT AS txn_year, month(txn_day)::INT AS txn_month,
       customer_state, count(*) AS txn_count, sum(amount) AS total_volume
FROM ${booked_facts}
WHERE transaction_type IN ('Deposit', 'Withdrawal')
GROUP BY ALL
