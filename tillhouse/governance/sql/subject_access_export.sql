WITH held AS (SELECT customer_id, account_id FROM accounts
              UNION SELECT customer_id, account_id FROM account_customers SEMI JOIN accounts USING (account_id)),
linked(customer_id, table_name, row_id) AS (
    SELECT customer_id, 'customers', customer_id::VARCHAR FROM customers
    UNION SELECT customer_id, 'accounts', account_id::VARCHAR FROM held
    UNION SELECT customer_id, 'account_customers', account_id::VARCHAR FROM account_customers
    UNION SELECT customer_id, 'loans', loan_id::VARCHAR FROM loans
    UNION SELECT customer_id, 'bank_transactions', transaction_id FROM held JOIN bank_transactions USING (account_id)
    UNION SELECT customer_id, 'bank_transactions', transaction_id
          FROM held JOIN bank_transactions ON related_account_id = held.account_id
)
SELECT * FROM linked SEMI JOIN customers USING (customer_id)
WHERE customer_id IN (SELECT customer_id FROM service_requests WHERE request_type = 'DataAccess')
