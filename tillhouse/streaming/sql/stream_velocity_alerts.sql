SELECT customer_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS txn_count,
       sum(amount) AS window_volume
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, transaction_date) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM ${stream_fact_ingest} SEMI JOIN accounts USING (account_id) WHERE NOT is_late)
GROUP BY customer_id, window_start
HAVING txn_count >= 5 AND window_volume > 50000
