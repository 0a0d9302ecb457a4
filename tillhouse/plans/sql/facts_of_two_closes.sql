-- Each fact with the run that loaded it, and the customer and branch that its account had then.
WITH offered AS (
    SELECT 1 AS run_no, * FROM bank_transactions WHERE transaction_date < TIMESTAMP '2025-10-01'
    UNION ALL SELECT 2, * FROM bank_transactions
),
exports AS (SELECT 1 AS run_no, * FROM accounts_prior UNION ALL SELECT 2, * FROM accounts)
SELECT run_no AS loaded_by, amount, account_id, customer_id, branch_id
FROM offered JOIN exports USING (run_no, account_id)
SEMI JOIN customers USING (customer_id) SEMI JOIN branches USING (branch_id)
QUALIFY run_no = min(run_no) OVER (PARTITION BY transaction_id)
