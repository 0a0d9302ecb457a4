-- The booked facts, each held against all facts of its customer.
SELECT *, count(*) OVER customer AS history_count, avg(amount) OVER customer AS mean_amount,
       if(min(amount) OVER customer = max(amount) OVER customer, 0,
          (amount - mean_amount) / stddev_samp(amount) OVER customer) AS amount_z,
       amount BETWEEN 9000 AND 9999 AS is_near_limit,
       least(8 * abs(amount_z), 60) + if(is_near_limit, 25, 0) + if(is_weekend, 5, 0) AS risk_score
FROM ${booked_facts}
WINDOW customer AS (PARTITION BY customer_id)
