WITH active AS (
    SELECT branch_id, branch_name, state, total_volume AS volume, txn_count, unique_customers, avg_ticket
    FROM ${branch_performance} WHERE txn_count > 0
),
placed AS (
    SELECT *, row_number() OVER (ORDER BY volume) / count(*) OVER () AS by_volume,
           row_number() OVER (ORDER BY avg_ticket) / count(*) OVER () AS by_ticket,
           row_number() OVER (ORDER BY unique_customers) / count(*) OVER () AS by_customers
    FROM active
)
SELECT * EXCLUDE (by_volume, by_ticket, by_customers),
       50 * avg(by_volume) OVER v + 30 * avg(by_ticket) OVER t + 20 * avg(by_customers) OVER c AS profitability_score,
       40 * avg(by_volume) OVER v + 20 * avg(by_ticket) OVER t + 40 * avg(by_customers) OVER c AS efficiency_score
FROM placed
WINDOW v AS (PARTITION BY volume), t AS (PARTITION BY avg_ticket), c AS (PARTITION BY unique_customers)
