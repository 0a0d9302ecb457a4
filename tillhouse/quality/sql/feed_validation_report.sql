WITH feed AS ${typed_feed},
checks(column_name, rule_name, severity, issue_count) AS (
    SELECT 'transaction_id', 'not_null', 'critical', count(*) FROM feed WHERE transaction_id IS NULL
    UNION ALL SELECT 'account_id', 'not_null', 'critical', count(*) FROM feed WHERE account_id IS NULL
    UNION ALL SELECT 'amount', 'not_null', 'critical', count(*) FROM feed WHERE amount_text IS NULL
    UNION ALL SELECT 'transaction_id', 'unique', 'critical', count(*) - count(DISTINCT [transaction_id]) FROM feed
    UNION ALL SELECT 'account_id', 'fk', 'critical', count(*) FROM feed ANTI JOIN accounts USING (account_id)
    UNION ALL SELECT 'amount', 'format', 'warning', count(amount_text) - count(amount) FROM feed
    UNION ALL SELECT 'transaction_date', 'format', 'warning', count(date_text) - count(transaction_date) FROM feed
    UNION ALL SELECT 'amount', 'range', 'warning', count(*) FROM feed WHERE amount NOT BETWEEN 0.01 AND 1000000000
)
SELECT * FROM checks WHERE issue_count > 0
