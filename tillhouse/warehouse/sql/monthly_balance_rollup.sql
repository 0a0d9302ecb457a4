SELECT branch_id, date_trunc('month', day)::DATE AS month_start,
       count(*) FILTER (day = last_day(day)) AS open_accounts,
       sum(balance) FILTER (day = last_day(day)) AS closing_balance,
       sum(balance)::DOUBLE / max(dayofmonth(last_day(day))) AS avg_daily_balance
FROM ${balance_history}
GROUP BY 1, 2
