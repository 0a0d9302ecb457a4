WITH loads AS (
    SELECT branch_id, txn_count, coalesce(total_volume, 0) AS volume,
           (SELECT count(*) FROM employees e WHERE e.branch_id = p.branch_id) AS employee_count
    FROM ${branch_performance} p
)
SELECT *, txn_count / nullif(employee_count, 0) AS txns_per_employee,
       100 * volume::DOUBLE / nullif(sum(volume) OVER (), 0) AS share_pct,
       row_number() OVER (ORDER BY volume DESC, branch_id) <= 5 AS is_top_five
FROM loads
