WITH secured(table_name, branch_id, row_count, amount) AS (
    SELECT 'accounts', branch_id, count(*), sum(balance) FROM accounts GROUP BY branch_id
    UNION ALL SELECT 'loans', branch_id, count(*), sum(principal_amount) FROM loans GROUP BY branch_id
    UNION ALL SELECT 'employees', branch_id, count(*), NULL FROM employees GROUP BY branch_id
),
users AS (SELECT *, unnest(['accounts', 'loans', 'employees']) AS table_name FROM employees WHERE user_name IS NOT NULL)
SELECT employee_id, user_name, u.table_name, coalesce(sum(row_count), 0)::BIGINT AS visible_rows,
       count(s.branch_id) AS visible_branches,
       if(u.table_name = 'employees', NULL, coalesce(sum(amount), 0)) AS visible_amount
FROM users u
LEFT JOIN secured s ON s.table_name = u.table_name
                   AND (s.branch_id = u.branch_id OR access_role IN ('executive', 'engineer', 'owner'))
GROUP BY employee_id, user_name, u.table_name
