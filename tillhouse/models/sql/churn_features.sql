WITH owned AS (
    SELECT customer_id, amount, epoch_us(transaction_date) AS micros,
           (SELECT epoch_us(max(transaction_date) - INTERVAL 90 DAY) FROM bank_transactions) AS cutoff
    FROM bank_transactions JOIN accounts USING (account_id)
)
SELECT c.customer_id, count(amount) AS txn_count, coalesce(sum(amount), 0) AS volume,
       coalesce(avg(amount), 0) AS avg_ticket, coalesce(stddev_samp(amount), 0) AS std_ticket,
       coalesce((max(micros) - min(micros)) // 86400000000, 0)::INT AS tenure_days,
       coalesce((max(cutoff) - max(micros)) // 86400000000, 9999)::INT AS days_idle,
       coalesce(max(c.age_years), 0) AS age_years,
       (SELECT count(*) FROM accounts a WHERE a.customer_id = c.customer_id) AS account_count,
       c.customer_id NOT IN (SELECT customer_id FROM owned WHERE micros > cutoff) AS churned
FROM ${customer_ages} c
LEFT JOIN owned o ON o.customer_id = c.customer_id AND micros <= cutoff
GROUP BY c.customer_id
