WITH placed AS (
    SELECT t.transaction_id, a.customer_id, t.transaction_date::DATE AS txn_day, t.amount,
           (SELECT {city: e.city, state: e.state} FROM customer_changes e
            WHERE e.customer_id = a.customer_id AND e.changed_at::DATE <= t.transaction_date::DATE
            ORDER BY e.changed_at DESC, e.change_id DESC LIMIT 1) AS edited,
           (SELECT {city: e.city, state: e.state} FROM customer_changes e WHERE e.customer_id = a.customer_id
            ORDER BY e.changed_at DESC, e.change_id DESC LIMIT 1) AS latest,
           {city: coalesce(c.city, 'UNK'), state: coalesce(c.state, 'UNK')} AS registered
    FROM bank_transactions t
    JOIN accounts a ON a.account_id = t.account_id
    LEFT JOIN customers c ON c.customer_id = a.customer_id
)
SELECT transaction_id, customer_id, txn_day, amount, (coalesce(edited, registered)).city AS city,
       (coalesce(edited, registered)).state AS state, (coalesce(latest, registered)).state AS current_state
FROM placed
