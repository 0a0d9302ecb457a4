WITH booked AS (SELECT * FROM bank_transactions JOIN accounts USING (account_id)),
history AS (
    SELECT customer_id, avg(amount) AS mean_amount, stddev_samp(amount) AS deviation
    FROM booked GROUP BY customer_id HAVING min(amount) < max(amount)
),
together AS (
    SELECT * FROM booked
    UNION ALL BY NAME
    SELECT * FROM ${stream_fact_ingest}
    SEMI JOIN accounts USING (account_id) ANTI JOIN bank_transactions USING (transaction_id)
)
SELECT transaction_id, landing_id, customer_id, amount, coalesce((amount - mean_amount) / deviation, 0) AS amount_z,
       sum(amount) OVER recent AS window_volume, (count(DISTINCT branch_id) OVER recent)::INT AS branch_spread,
       isodow(transaction_date) >= 6 AS is_weekend
FROM together LEFT JOIN history USING (customer_id)
WINDOW recent AS (
    PARTITION BY customer_id ORDER BY landing_id NULLS FIRST, transaction_date, transaction_id ROWS 4 PRECEDING
)
QUALIFY landing_id IS NOT NULL
