SELECT account_type, branch_id, branch_name, sum(amount) AS volume,
       rank() OVER (PARTITION BY account_type ORDER BY sum(amount) DESC)::INT AS rank_in_type
FROM ${booked_facts}
GROUP BY account_type, branch_id, branch_name
