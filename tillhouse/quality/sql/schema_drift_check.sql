WITH described AS (
    SELECT 'expected' AS side, column_name, column_type FROM (DESCRIBE bank_transactions)
    UNION ALL SELECT 'found', column_name, column_type FROM (DESCRIBE transaction_feed)
),
kinds AS (
    SELECT column_name, max(kind) FILTER (side = 'expected') AS expected_kind,
           max(kind) FILTER (side = 'found') AS found_kind
    FROM (SELECT *, CASE WHEN column_type LIKE '%INT%' THEN 'integer' WHEN column_type LIKE 'DECIMAL%' THEN 'decimal'
                         WHEN column_type LIKE 'TIMESTAMP%' THEN 'timestamp' ELSE 'text' END AS kind
          FROM described)
    GROUP BY column_name
),
losses(column_name, lost_values) AS (
    SELECT 'amount', count(amount_text) - count(amount) FROM ${typed_feed}
    UNION ALL SELECT 'transaction_date', count(date_text) - count(transaction_date) FROM ${typed_feed}
)
SELECT column_name, expected_kind, found_kind,
       CASE WHEN found_kind IS NULL THEN 'missing' WHEN expected_kind IS NULL THEN 'added'
            WHEN expected_kind <> found_kind THEN 'retyped' ELSE 'none' END AS drift,
       drift <> 'none' AS is_critical, lost_values
FROM kinds LEFT JOIN losses USING (column_name)
