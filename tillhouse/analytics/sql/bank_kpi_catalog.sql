WITH facts AS ${booked_facts},
figures AS (
    SELECT (SELECT coalesce(sum(principal_amount::DOUBLE * interest_rate / 100), 0) FROM loans WHERE status = 'Active')
               AS interest_income,
           (SELECT avg(balance) FROM accounts WHERE status = 'Active') AS avg_earning_assets
)
SELECT 'interest_income' AS kpi_name, interest_income AS kpi_value FROM figures
UNION ALL SELECT 'avg_earning_assets', avg_earning_assets FROM figures
UNION ALL SELECT 'nim_proxy', interest_income / nullif(avg_earning_assets, 0) FROM figures
UNION ALL SELECT 'npl_pct', 100 * sum(if(status = 'Defaulted', principal_amount, 0))::DOUBLE
                            / nullif(sum(principal_amount), 0) FROM loans
UNION ALL SELECT 'delinquency_pct',
                 100 * avg(if(status = 'Active' AND start_date + to_months(term_months) < DATE '2025-12-31', 1, 0))
          FROM loans
UNION ALL SELECT 'cross_sell_index', count(*) / nullif(count(DISTINCT customer_id), 0) FROM account_customers
UNION ALL SELECT 'txns_per_day', count(*) / nullif(count(DISTINCT txn_day), 0) FROM facts
UNION ALL SELECT 'peak_hour_load', coalesce(max(n), 0)
          FROM (SELECT count(*) AS n FROM facts GROUP BY date_trunc('hour', transaction_date))
