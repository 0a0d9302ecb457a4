WITH selected AS (
    SELECT *, txn_day >= DATE '2025-07-01' AS is_current
    FROM ${booked_facts} JOIN ${customer_ages} USING (customer_id)
    WHERE transaction_type IN ('Deposit', 'Withdrawal', 'Transfer') AND account_type IN ('Checking', 'Savings')
      AND amount BETWEEN 0 AND 50000 AND age_years BETWEEN 24 AND 49
      AND txn_day BETWEEN DATE '2025-07-01' - 184 AND DATE '2025-12-31'
),
metrics AS (
    SELECT is_current,
           unnest(['volume', 'txn_count', 'avg_ticket', 'active_accounts', 'active_customers', 'deposits',
                   'withdrawals', 'net_flow', 'weekend_pct']) AS metric_name,
           unnest([sum(amount)::DOUBLE, count(amount), avg(amount), count(DISTINCT account_id),
                   count(DISTINCT customer_id), sum(amount) FILTER (transaction_type = 'Deposit'),
                   sum(amount) FILTER (transaction_type = 'Withdrawal'),
                   sum(CASE transaction_type WHEN 'Deposit' THEN amount WHEN 'Withdrawal' THEN -amount END),
                   100 * avg(is_weekend::INT)]) AS metric
    FROM (VALUES (true), (false)) periods(is_current) LEFT JOIN selected USING (is_current)
    GROUP BY is_current
)
SELECT metric_name, coalesce(max(metric) FILTER (is_current), 0) AS current_value,
       coalesce(max(metric) FILTER (NOT is_current), 0) AS prior_value,
       100 * (current_value - prior_value) / nullif(prior_value, 0) AS change_pct
FROM metrics
GROUP BY metric_name
