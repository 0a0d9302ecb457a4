WITH flags AS (
    SELECT (n + 1)::INT AS flag_key, n >= 8 AS is_weekend, n % 8 >= 4 AS is_high_value,
           ['Branch', 'Online', 'Mobile', 'ATM'][n % 4 + 1] AS channel
    FROM range(16) numbers(n)
)
SELECT f.*, count(t.transaction_id) AS txn_count, coalesce(sum(t.amount), 0) AS total_volume
FROM flags f
LEFT JOIN bank_transactions t ON t.channel = f.channel AND (t.amount >= 10000) = f.is_high_value
                             AND (isodow(t.transaction_date) >= 6) = f.is_weekend
GROUP BY ALL
