SELECT branch_id, strftime(txn_day, '%Y%m')::INT AS year_month, count(*) AS txn_count, sum(amount) AS total_volume,
       sum(if(transaction_type = 'Deposit', amount, 0)) AS deposit_volume,
       sum(if(transaction_type = 'Withdrawal', amount, 0)) AS withdrawal_volume,
       count(DISTINCT customer_id) AS unique_customers
FROM ${booked_facts}
GROUP BY 1, 2
