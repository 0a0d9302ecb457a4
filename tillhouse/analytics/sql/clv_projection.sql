WITH history AS (
    SELECT customer_id, min(txn_day) AS first_txn, max(txn_day) AS last_txn, count(*) AS frequency,
           sum(amount) AS lifetime_value
    FROM ${booked_facts} GROUP BY customer_id
)
SELECT *, (last_txn - first_txn + 1)::INT AS tenure_days,
       frequency / nullif(date_diff('month', first_txn, last_txn), 0) AS txns_per_month,
       lifetime_value::DOUBLE / (date_diff('month', first_txn, last_txn) + 1) * 24
           * (1 - 0.3::DOUBLE * (DATE '2025-12-31' - last_txn) / 365) AS projected_clv,
       ntile(10) OVER (ORDER BY lifetime_value DESC, customer_id)::INT AS clv_decile
FROM history
