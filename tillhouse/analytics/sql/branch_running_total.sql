SELECT branch_id, branch_name, txn_day, sum(amount) AS daily_total,
       sum(sum(amount)) OVER (PARTITION BY branch_id ORDER BY txn_day) AS cumulative_total
FROM ${booked_facts}
WHERE month_start = (SELECT date_trunc('month', max(transaction_date)) FROM bank_transactions)
GROUP BY branch_id, branch_name, txn_day
