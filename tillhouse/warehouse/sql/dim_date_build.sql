WITH days AS (
    SELECT unnest(generate_series(coalesce(min(transaction_date)::DATE, DATE '2024-12-31'),
                                  coalesce(max(transaction_date)::DATE, DATE '2025-12-31'), INTERVAL 1 DAY))::DATE AS d
    FROM bank_transactions
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, year(d)::INT AS cal_year,
       quarter(d)::INT AS cal_quarter, month(d)::INT AS cal_month, monthname(d) AS month_name,
       day(d)::INT AS day_of_month, (dayofweek(d) + 1)::INT AS day_of_week, dayname(d) AS day_name,
       isodow(d) >= 6 AS is_weekend
FROM days
