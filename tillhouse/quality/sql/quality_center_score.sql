WITH parts AS (
    SELECT (SELECT avg(completeness_pct) FROM ${column_completeness}) AS completeness_pct,
           100 * count(DISTINCT [transaction_id]) / count(*) AS uniqueness_pct,
           100 * count(*) FILTER (amount > 0) / count(*) AS valid_amount_pct,
           max(transaction_date) AS latest_transaction
    FROM ${typed_feed}
    HAVING count(*) > 0
)
SELECT completeness_pct, uniqueness_pct, valid_amount_pct,
       0.5 * completeness_pct + 0.25 * uniqueness_pct + 0.25 * valid_amount_pct AS score, latest_transaction,
       floor(epoch(TIMESTAMP '2026-08-01' - latest_transaction) / 86400)::INT AS age_days
FROM parts
