WITH subjects AS (
    SELECT 'executive_kpi' AS view_name, 0::BIGINT AS subject_id
    UNION ALL SELECT 'branch_performance', branch_id FROM branches
    UNION ALL SELECT 'customer_360', customer_id FROM customers
),
stored AS (
    SELECT run_no, amount, account_id, customer_id,
           unnest(['executive_kpi', 'branch_performance', 'customer_360']) AS view_name,
           unnest([0, branch_id, customer_id]) AS subject_id
    FROM ${facts_of_two_closes} JOIN (VALUES (1), (2)) runs(run_no) ON loaded_by <= run_no
)
SELECT run_no, view_name, subject_id, count(amount) AS txn_count, sum(amount) AS total_volume,
       count(DISTINCT account_id) AS account_count,
       if(view_name = 'customer_360', NULL, count(DISTINCT customer_id)) AS customer_count
FROM (SELECT unnest([1, 2]) AS run_no, * FROM subjects) LEFT JOIN stored USING (run_no, view_name, subject_id)
GROUP BY run_no, view_name, subject_id
