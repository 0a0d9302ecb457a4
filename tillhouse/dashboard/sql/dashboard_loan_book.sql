SELECT breakdown, member_name, count(*) AS loan_count, sum(principal_amount) AS principal,
       avg(interest_rate) AS avg_rate, 100 * avg((status = 'Defaulted')::INT) AS defaulted_pct
FROM (SELECT *, unnest(['total', 'loan_type', 'status', 'vintage']) AS breakdown,
             unnest(['All', loan_type, status, year(start_date) || ':' || status]) AS member_name
      FROM loans)
WHERE member_name IS NOT NULL
GROUP BY breakdown, member_name
