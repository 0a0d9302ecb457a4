WITH judged AS (
    SELECT landing_id, source_file, f.account_id,
           CASE WHEN a.account_id IS NULL THEN 'unknown_account' WHEN status <> 'Active' THEN 'not_active'
                ELSE 'accepted' END AS verdict
    FROM transaction_feed f LEFT JOIN accounts a ON a.account_id = f.account_id
)
SELECT *, bool_and(verdict = 'accepted') OVER batch AS batch_accepted,
       count(*) FILTER (verdict <> 'accepted') OVER batch AS batch_rejections
FROM judged
WINDOW batch AS (PARTITION BY source_file)
