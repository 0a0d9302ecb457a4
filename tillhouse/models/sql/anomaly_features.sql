SELECT transaction_id, customer_id, amount,
       if(min(amount) OVER customer = max(amount) OVER customer, 0,
          (amount - avg(amount) OVER customer) / stddev_samp(amount) OVER customer) AS amount_z,
       sum(amount) OVER recent AS window_volume, (count(DISTINCT branch_id) OVER recent)::INT AS branch_spread,
       isodow(transaction_date) >= 6 AS is_weekend
FROM bank_transactions JOIN accounts USING (account_id)
WINDOW customer AS (PARTITION BY customer_id),
       recent AS (PARTITION BY customer_id ORDER BY transaction_date, transaction_id ROWS 4 PRECEDING)
