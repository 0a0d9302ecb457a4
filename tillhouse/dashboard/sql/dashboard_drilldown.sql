WITH facts AS (
    SELECT * FROM ${dashboard_base_build} SEMI JOIN customers USING (customer_id) SEMI JOIN branches USING (branch_id)
),
grouped(request_no, top, members, metric_value) AS (
    SELECT 1, NULL, [branch_state, account_type, transaction_type, month_start::VARCHAR], sum(amount)
    FROM facts GROUP BY 3
    UNION ALL SELECT 2, 10, [branch_name, age_group], count(*) FROM facts WHERE age_group IS NOT NULL GROUP BY 3
    UNION ALL SELECT 3, 25, [customer_id::VARCHAR, txn_year::VARCHAR], sum(amount) FROM facts GROUP BY 3
)
SELECT request_no, row_number() OVER (PARTITION BY request_no ORDER BY metric_value DESC, members) AS list_position,
       members, metric_value
FROM grouped
QUALIFY top IS NULL OR list_position <= top
