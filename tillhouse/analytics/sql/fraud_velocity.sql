SELECT transaction_id, customer_id, customer_name, txn_day, amount, sum(amount) OVER run AS window_volume,
       round(window_volume * 0.2, 2)::DECIMAL(18, 2) AS window_avg
FROM ${booked_facts}
WINDOW run AS (PARTITION BY customer_id ORDER BY transaction_date, transaction_id ROWS 4 PRECEDING)
QUALIFY count(*) OVER run = 5 AND window_volume > 50000
ORDER BY window_volume DESC, transaction_id
LIMIT 100
