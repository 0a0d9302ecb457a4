WITH valid AS (
    FROM bank_transactions
    WHERE transaction_type = 'Transfer' AND amount > 0 AND related_account_id <> account_id
      AND account_id IN (SELECT account_id FROM accounts) AND related_account_id IN (SELECT account_id FROM accounts)
)
SELECT transaction_id, 'debit' AS leg, account_id, related_account_id AS counterparty_id, -amount AS signed_amount,
       transaction_date
FROM valid
UNION ALL
SELECT transaction_id, 'credit', related_account_id, account_id, amount, transaction_date FROM valid
