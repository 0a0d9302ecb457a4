-- Every account's balance at the end of each day of the booked history, from its opening on.
SELECT d.day, d.account_id, d.customer_id, d.branch_id,
       d.balance - coalesce(sum(m.net) OVER (PARTITION BY d.account_id ORDER BY d.day DESC
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS balance
FROM (SELECT *, unnest(generate_series(greatest(open_date, DATE '2021-01-01'), DATE '2025-12-31',
                                       INTERVAL 1 DAY))::DATE AS day
      FROM accounts) d
LEFT JOIN ${account_movements} m ON m.account_id = d.account_id AND m.day = d.day
