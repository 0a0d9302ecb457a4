SELECT branch_id, branch_name, state, total_volume AS volume, txn_count, unique_customers, avg_ticket,
       percent_rank() OVER (ORDER BY total_volume NULLS FIRST) AS volume_percentile,
       percent_rank() OVER (ORDER BY unique_customers) AS customers_percentile,
       percent_rank() OVER (ORDER BY avg_ticket NULLS FIRST) AS ticket_percentile,
       100 * (0.4 * volume_percentile + 0.4 * customers_percentile + 0.2 * ticket_percentile) AS efficiency_score,
       rank() OVER (PARTITION BY state ORDER BY total_volume DESC NULLS LAST)::INT AS rank_in_state
FROM ${branch_performance}
