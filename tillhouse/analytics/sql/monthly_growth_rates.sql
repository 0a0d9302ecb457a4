WITH facts AS ${booked_facts},
calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start FROM facts
),
months AS (
    SELECT month_start,
           (SELECT coalesce(sum(amount), 0) FROM facts f
            WHERE f.month_start = c.month_start AND transaction_type = 'Deposit') AS deposit_volume,
           (SELECT coalesce(sum(principal_amount), 0) FROM loans
            WHERE date_trunc('month', start_date) = c.month_start) AS new_principal,
           (SELECT count(DISTINCT customer_id) FROM facts f WHERE f.month_start = c.month_start) AS active_customers
    FROM calendar c
)
SELECT m.*,
       100 * (m.deposit_volume - p.deposit_volume)::DOUBLE / nullif(p.deposit_volume, 0) AS deposit_growth_pct,
       100 * (m.new_principal - p.new_principal)::DOUBLE / nullif(p.new_principal, 0) AS loan_growth_pct,
       100 * (m.active_customers - y.active_customers) / nullif(y.active_customers, 0) AS customer_growth_pct
FROM months m
LEFT JOIN months p ON p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.month_start = m.month_start - INTERVAL 12 MONTH
