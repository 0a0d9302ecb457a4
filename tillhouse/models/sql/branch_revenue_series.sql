-- Every month of each branch's history; one without business repeats the month before.
WITH monthly AS (
    SELECT branch_id, branch_name, date_trunc('month', transaction_date)::DATE AS month_start, sum(amount) AS revenue
    FROM bank_transactions JOIN accounts USING (account_id) JOIN branches USING (branch_id)
    GROUP BY ALL
),
calendar AS (
    SELECT branch_id, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM monthly GROUP BY branch_id
)
SELECT c.branch_id, m.branch_name, c.month_start, m.revenue,
       row_number() OVER (PARTITION BY c.branch_id ORDER BY c.month_start) AS place,
       (count(*) OVER (PARTITION BY c.branch_id))::INT AS series_months
FROM calendar c ASOF JOIN monthly m ON m.branch_id = c.branch_id AND c.month_start >= m.month_start
