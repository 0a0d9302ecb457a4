SELECT sum(amount) AS total_volume, count(*) AS txn_count,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT account_id) AS active_accounts,
       avg(amount) AS avg_ticket,
       sum(if(is_weekend, amount, 0)) AS weekend_volume,
       sum(if(transaction_type = 'Deposit', amount, 0)) AS deposit_volume,
       sum(if(transaction_type = 'Withdrawal', amount, 0)) AS withdrawal_volume,
       deposit_volume - withdrawal_volume AS net_flow,
       weekend_volume::DOUBLE / nullif(total_volume, 0) AS weekend_share,
       total_volume::DOUBLE / nullif(active_customers, 0) AS revenue_per_customer
FROM ${booked_facts}
