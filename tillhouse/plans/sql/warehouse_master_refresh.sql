WITH offered AS (
    SELECT 1 AS run_no, * FROM bank_transactions WHERE transaction_date < TIMESTAMP '2025-10-01'
    UNION ALL SELECT 2, * FROM bank_transactions
),
exports AS (SELECT 1 AS run_no, * FROM accounts_prior UNION ALL SELECT 2, * FROM accounts),
loaded AS (
    SELECT run_no AS loaded_by, transaction_date, customer_id, branch_id
    FROM offered JOIN exports USING (run_no, account_id)
    SEMI JOIN customers USING (customer_id) SEMI JOIN branches USING (branch_id)
    QUALIFY run_no = min(run_no) OVER (PARTITION BY transaction_id)
)
SELECT run AS run_no, unnest(range(1, 8))::INT AS step_no,
       unnest(['dim_date', 'dim_branch', 'dim_customer', 'dim_account', 'fact_transaction', 'agg_branch_monthly',
               'agg_customer_annual']) AS step_name,
       'SUCCESS' AS status,
       unnest([(SELECT coalesce(max(transaction_date)::DATE - min(transaction_date)::DATE + 1, 0)
                FROM offered WHERE run_no = run),
               (SELECT count(*) FROM branches),
               (SELECT count(*) FROM customers),
               (SELECT count(DISTINCT account_id) FROM exports WHERE run_no <= run),
               (SELECT count(*) FROM loaded WHERE loaded_by <= run),
               (SELECT count(DISTINCT (branch_id, last_day(transaction_date))) FROM loaded WHERE loaded_by <= run),
               (SELECT count(DISTINCT (customer_id, year(transaction_date))) FROM loaded WHERE loaded_by <= run)
              ]) AS rows_total
FROM (VALUES (1), (2)) runs(run)
