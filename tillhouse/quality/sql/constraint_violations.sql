WITH judged(table_name, row_id, rule_name) AS (
    SELECT 'customers', customer_id::VARCHAR, unnest([
        if(NOT regexp_full_match(email, '(?s).+@.+[.].+'), 'email_format', NULL),
        if(count(email) OVER (PARTITION BY email) > 1, 'email_unique', NULL),
        if(date_of_birth NOT BETWEEN DATE '1900-01-01' AND DATE '2025-12-31', 'birth_range', NULL)])
    FROM customers
    UNION ALL
    SELECT 'accounts', account_id::VARCHAR, unnest([
        if(account_type NOT IN ('Checking', 'Savings', 'Credit'), 'type_domain', NULL),
        if(status NOT IN ('Active', 'Closed', 'Suspended'), 'status_domain', NULL),
        if(customer_id NOT IN (SELECT customer_id FROM customers), 'fk_customer_id', NULL),
        if(branch_id NOT IN (SELECT branch_id FROM branches), 'fk_branch_id', NULL)])
    FROM accounts
    UNION ALL
    SELECT 'loans', loan_id::VARCHAR, unnest([
        if(principal_amount <= 0, 'principal_positive', NULL),
        if(term_months <= 0, 'term_positive', NULL),
        if(interest_rate NOT BETWEEN 0.01 AND 99.99, 'rate_range', NULL),
        if(status NOT IN ('Active', 'Paid', 'Defaulted'), 'status_domain', NULL),
        if(customer_id NOT IN (SELECT customer_id FROM customers), 'fk_customer_id', NULL),
        if(branch_id NOT IN (SELECT branch_id FROM branches), 'fk_branch_id', NULL)])
    FROM loans
    UNION ALL
    SELECT 'bank_transactions', transaction_id, unnest([
        if(transaction_type NOT IN ('Deposit', 'Withdrawal', 'Transfer', 'Payment'), 'type_domain', NULL),
        if(amount <= 0, 'amount_positive', NULL),
        if(related_account_id = account_id, 'self_transfer', NULL),
        if(account_id NOT IN (SELECT account_id FROM accounts), 'fk_account_id', NULL),
        if(related_account_id IS NOT NULL AND related_account_id NOT IN (SELECT account_id FROM accounts),
           'fk_related_account_id', NULL)])
    FROM bank_transactions
)
SELECT * FROM judged WHERE rule_name IS NOT NULL
