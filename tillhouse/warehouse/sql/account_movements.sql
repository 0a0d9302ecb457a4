-- What each account gained or lost on each day up to the export.
SELECT account_id, transaction_date::DATE AS day, sum(amount) AS net
FROM (SELECT account_id, transaction_date, if(transaction_type = 'Deposit', amount, -amount) AS amount
      FROM bank_transactions WHERE transaction_type IN ('Deposit', 'Withdrawal', 'Payment', 'Transfer')
      UNION ALL
      SELECT related_account_id, transaction_date, amount FROM bank_transactions WHERE transaction_type = 'Transfer')
WHERE transaction_date < TIMESTAMP '2026-01-01'
GROUP BY ALL
