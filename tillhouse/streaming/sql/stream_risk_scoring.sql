WITH history AS (
    SELECT customer_id, avg(amount) AS mean_amount, stddev_samp(amount) AS deviation
    FROM bank_transactions JOIN accounts USING (account_id)
    GROUP BY customer_id HAVING min(amount) < max(amount)
)
SELECT landing_id, transaction_id, customer_id, amount, coalesce((amount - mean_amount) / deviation, 0) AS amount_z,
       least(8 * abs(amount_z), 60) + if(amount BETWEEN 9000 AND 9999, 25, 0) + if(isodow(transaction_date) >= 6, 5, 0)
           AS risk_score,
       risk_score >= 70 AS is_high_risk
FROM ${typed_feed} JOIN accounts USING (account_id) LEFT JOIN history USING (customer_id)
WHERE amount IS NOT NULL AND transaction_date IS NOT NULL
