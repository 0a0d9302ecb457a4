-- The first readable line of each transaction id.
SELECT * FROM ${typed_feed}
WHERE account_id IS NOT NULL AND amount IS NOT NULL AND transaction_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landing_id) = 1
