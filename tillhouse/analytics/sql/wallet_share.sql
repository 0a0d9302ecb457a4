SELECT branch_id, customer_id, sum(amount) AS customer_volume,
       sum(sum(amount)) OVER (PARTITION BY branch_id) AS branch_volume,
       customer_volume::DOUBLE / nullif(branch_volume, 0) AS wallet_share
FROM ${booked_facts}
GROUP BY branch_id, customer_id
