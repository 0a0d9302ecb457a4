WITH counts AS (
    SELECT count(COLUMNS(f.* EXCLUDE (amount, amount_text, date_text))) AS "transaction_feed.\0",
           count(f.amount_text) AS "transaction_feed.amount",
           count(COLUMNS(a.* EXCLUDE (account_id))) AS "accounts.\0",
           count(COLUMNS(c.* EXCLUDE (customer_id))) AS "customers.\0",
           count(COLUMNS(b.* EXCLUDE (branch_id))) AS "branches.\0",
           count(*) AS line_count
    FROM ${typed_feed} f
    LEFT JOIN accounts a ON a.account_id = f.account_id
    LEFT JOIN customers c ON c.customer_id = a.customer_id
    LEFT JOIN branches b ON b.branch_id = a.branch_id
)
SELECT split_part(cell, '.', 1) AS source_table, split_part(cell, '.', 2) AS column_name, filled_rows,
       100 * filled_rows / line_count AS completeness_pct
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (line_count)) INTO NAME cell VALUE filled_rows)
WHERE line_count > 0
