WITH whole_customers AS (FROM customers WHERE COLUMNS(*) IS NOT NULL),
sound_customers AS (SELECT min(customer_id) AS customer_id FROM whole_customers GROUP BY email),
valid_employees AS (FROM employees WHERE COLUMNS(* EXCLUDE (user_name, access_role)) IS NOT NULL),
valid_accounts AS (
    FROM accounts WHERE open_date IS NOT NULL
    AND account_type IN ('Checking', 'Savings', 'Credit') AND status IN ('Active', 'Closed', 'Suspended')
),
valid_loans AS (
    FROM loans WHERE start_date IS NOT NULL
    AND least(principal_amount, interest_rate, term_months) > 0 AND status IN ('Active', 'Paid', 'Defaulted')
),
valid_transactions AS (
    FROM bank_transactions WHERE amount > 0 AND transaction_type IN ('Deposit', 'Withdrawal', 'Transfer', 'Payment')
),
sound_accounts AS (
    SELECT account_id FROM valid_accounts JOIN sound_customers USING (customer_id) JOIN branches USING (branch_id)
),
counted(table_name, offered, valid, accepted) AS (
    SELECT 'branches', count(*), count(*), count(*) FROM branches
    UNION ALL SELECT 'customers', (SELECT count(*) FROM customers), count(*), count(*) FROM sound_customers
    UNION ALL SELECT 'employees', (SELECT count(*) FROM employees), (SELECT count(*) FROM valid_employees), count(*)
              FROM valid_employees JOIN branches USING (branch_id)
    UNION ALL SELECT 'accounts', (SELECT count(*) FROM accounts), (SELECT count(*) FROM valid_accounts), count(*)
              FROM sound_accounts
    UNION ALL SELECT 'loans', (SELECT count(*) FROM loans), (SELECT count(*) FROM valid_loans), count(*)
              FROM valid_loans JOIN sound_customers USING (customer_id) JOIN branches USING (branch_id)
    UNION ALL SELECT 'bank_transactions', (SELECT count(*) FROM bank_transactions),
                     (SELECT count(*) FROM valid_transactions), count(*)
              FROM valid_transactions JOIN sound_accounts USING (account_id)
              WHERE related_account_id IS NULL OR related_account_id IN (FROM sound_accounts)
)
SELECT table_name, accepted AS accepted_rows, offered - valid AS invalid_rows, valid - accepted AS orphaned_rows
FROM counted
