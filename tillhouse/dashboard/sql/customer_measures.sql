-- Recency in whole 24-hour periods up to the latest fact, frequency and value of each customer with facts.
SELECT customer_id,
       ((epoch_us(max(max(transaction_date)) OVER ()) - epoch_us(max(transaction_date))) // 86400000000)::INT
           AS recency_days,
       count(*) AS frequency, sum(amount) AS monetary
FROM ${booked_facts}
GROUP BY customer_id
